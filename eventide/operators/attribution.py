"""Crediting purchases to the referral source a buyer last came through."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def referral_source(url: Column) -> Column:
    """The text after ``ref=`` in a url's query, from the first part that has any; else null."""
    query = F.when(F.instr(url, "?") > 0, F.substring(url, F.instr(url, "?") + 1, F.length(url)))
    parts = F.filter(F.split(query, "&", -1), lambda part: part.startswith("ref=") & (F.length(part) > 4))
    return F.substring(F.get(parts, F.lit(0)), F.lit(5), F.length(url))


def last_visits(purchases: DataFrame, visits: DataFrame, within_seconds: int = 86_400) -> DataFrame:
    """Add ``source`` and ``visit_time`` of the buyer's latest visit at or before each purchase.

    ``purchases`` has ``user_id, buy_time``, ``visits`` ``user_id, visit_time, source``. A
    visit counts for less than ``within_seconds``; ties go to the smaller source. Both
    are ordered per user and period of that length, with each visit also in the period
    after its own, so no task sorts all that a very active user did.
    """
    size = within_seconds * 1_000_000

    def period(time: str) -> Column:
        return F.floor(F.unix_micros(time) / size)

    columns = purchases.columns
    asked = purchases.select(*columns, F.col("buy_time").alias("time"), period("buy_time").alias("period"))
    known = visits.select("user_id", "source", F.col("visit_time").alias("time"),
                          F.explode(F.array(period("visit_time"), period("visit_time") + 1)).alias("period"))
    both = known.withColumn("visit", F.struct("source", F.col("time").alias("visit_time"))) \
        .unionByName(asked.withColumn("visit", F.lit(None)), allowMissingColumns=True)
    # At one time visits come first, the smallest source last.
    order = Window.partitionBy("user_id", "period").orderBy("time", F.col("visit").isNull(), F.desc("source"))
    latest = both.withColumn("latest", F.last("visit", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    recent = F.unix_micros("buy_time") - F.unix_micros("latest.visit_time") < size
    return latest.where("buy_time IS NOT NULL").select(
        *columns, F.when(recent, F.col("latest.source")).alias("source"), F.when(recent, F.col("latest.visit_time")).alias("visit_time"))
