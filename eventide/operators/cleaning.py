"""Cleaning the behavior feed: one spelling, one row per event, categories filled in."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Full-width Latin letters stand at a fixed distance from ASCII ones.
FULL_WIDTH = "".join(chr(ord(c) + 0xFEE0) for c in ascii_uppercase + ascii_lowercase)


def behavior_meaning(behavior: Column) -> Column:
    """``pv``, ``cart``, ``fav`` or ``buy`` as meant by a value in any spelling; else null.

    Only letters matter, in either case and width. ``pv`` may be part of a word.
    """
    letters = F.regexp_replace(F.translate(behavior, FULL_WIDTH + ascii_uppercase, ascii_lowercase * 3), "[^a-z]", "")
    return F.when(letters.contains("pv"), "pv").when(letters.isin("cart", "fav", "buy"), letters)


def distinct_events(rows: DataFrame) -> DataFrame:
    """One row per user, item, time and ``meaning``, with the smallest category that any copy has."""
    return rows.groupBy("user_id", "item_id", "event_time", F.col("meaning").alias("behavior")).agg(
        F.min("category_id").alias("category_id")).select("user_id", "item_id", "category_id", "behavior", "event_time")


def with_item_categories(events: DataFrame) -> DataFrame:
    """Fill missing categories with the one that most events of the item have, ties to the smaller."""
    known, missing = events.where("category_id IS NOT NULL"), events.where("category_id IS NULL")
    usual = (known.groupBy("item_id", "category_id").agg(F.count(F.lit(1)).alias("n")).groupBy("item_id")
             .agg(F.max(F.struct("n", -F.col("category_id").cast("bigint"))).alias("best"))
             .select("item_id", (-F.col("best.col2")).cast("int").alias("category_id")))
    return known.unionByName(missing.drop("category_id").join(usual, "item_id", "left").select(events.columns))
