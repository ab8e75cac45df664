"""Feed-health checks: duplicates, data-quality counts, per-key volumes.

Duplicate removal is a hash aggregate on all columns. Its map-side partial
step collapses copies inside each task, so a burst of identical rows (one
group of copies holding a large share of the feed) shrinks before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Exact behavior values the feed is supposed to carry.
BEHAVIOR_VALUES = ["pv", "cart", "fav", "buy"]


def evenly_dealt(df: DataFrame) -> DataFrame:
    """The same rows in tasks of a moderate size.

    A task that reads files may get ten million rows or more, and grouping rows that
    hardly repeat keeps all of them in memory. Copies are dealt out like other rows, so a
    large group of them still shrinks in every task.
    """
    return df.repartition(F.monotonically_increasing_id())


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per set of rows equal in every column (null equals null)."""
    return evenly_dealt(df).dropDuplicates()


def first_by(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep, per key (null equals null), the row with the smallest ``order_col``.

    Written as an aggregate of ``min(struct(order_col, ...))`` so the choice is
    combined map-side like any other aggregate; no sort of a whole group.
    """
    others = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.min(F.struct(order_col, *others)).alias("first")
    picked = df.groupBy(*keys).agg(packed)
    return picked.select(*keys, *[F.col("first")[c].alias(c) for c in [order_col, *others]]
                         ).select(*df.columns)


def behavior_issues(behavior: DataFrame) -> DataFrame:
    """Counts of the four behavior-table issues, one row each, zeros included.

    ``repeated_row`` counts rows beyond the first copy of equal rows.
    """
    cols = behavior.columns
    copies = evenly_dealt(behavior).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    repeated = copies.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("v")).scalar()
    allowed = F.col("behavior").isin(*BEHAVIOR_VALUES)
    totals = behavior.agg(
        F.count_if(F.col("category_id").isNull()).alias("null_category"),
        F.count_if(F.col("behavior").isNull()).alias("null_behavior"),
        F.count_if(F.col("behavior").isNotNull() & ~allowed).alias("off_form_behavior"))
    stacked = totals.select(F.explode(F.array(
        F.struct(F.lit("null_category").alias("issue"), F.col("null_category").alias("rows")),
        F.struct(F.lit("null_behavior").alias("issue"), F.col("null_behavior").alias("rows")),
        F.struct(F.lit("off_form_behavior").alias("issue"), F.col("off_form_behavior").alias("rows")),
        F.struct(F.lit("repeated_row").alias("issue"), repeated.alias("rows")),
    )).alias("r"))
    return stacked.select(F.col("r.issue").alias("issue"), F.col("r.rows").cast("bigint").alias("rows"))


def busiest_keys(df: DataFrame, key: str, n: int, distinct_of: str) -> DataFrame:
    """Keys with the most rows: rank, key, rows, distinct values of a column.

    Counting is a two-level aggregate (key, value) then key, so a hot key is
    combined map-side; only the small per-key table is ranked.
    """
    per_value = df.groupBy(key, distinct_of).agg(F.count(F.lit(1)).alias("n"))
    per_key = per_value.groupBy(key).agg(F.sum("n").cast("bigint").alias("events"),
                                         F.count(distinct_of).cast("bigint").alias("distinct_types"))
    head = per_key.orderBy(F.desc("events"), F.asc(key)).limit(n)
    w = Window.orderBy(F.desc("events"), F.asc(key))
    return head.select(F.row_number().over(w).cast("bigint").alias("rank"), key, "events", "distinct_types")


def offset_ranges(records: DataFrame) -> DataFrame:
    """Per topic partition: offset range, record count and offsets missing."""
    agg = records.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("records"))
    return agg.withColumn(
        "missing", F.col("max_offset") - F.col("min_offset") + F.lit(1) - F.col("records"))
