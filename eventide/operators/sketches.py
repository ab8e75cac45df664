"""Bounded-memory summaries: distinct counts, heavy hitters and quantiles.

``approx_distinct_per`` uses Spark's HyperLogLog sketches, which merge across
tasks and are unaffected by repeated values. ``heavy_hitters`` keeps a
Misra-Gries summary of at most ``counters`` entries in each task (one pass,
Arrow batches through pandas), then adds the per-task summaries by key.
Each task undercounts a key by at most ``n_task / (counters + 1)``, so the
merged estimate is low by at most ``total / (counters + 1)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct_per(df: DataFrame, group: Column, value: str, name: str,
                        lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct ``value`` per group from mergeable HLL sketches.

    ``lg_config_k=16`` has a relative standard error of about 0.4%.
    """
    return (df.groupBy(group)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_config_k))
                 .cast("double").alias(name)))


def misra_gries_summaries(key: str, counters: int):
    """A ``mapInPandas`` function: one Misra-Gries summary per task.

    Built as a closure so it ships to executors by value, with no import of
    this package needed there.
    """
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch[key].value_counts(dropna=True)
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({key: summary.index.astype("int64"),
                            "count": summary.values.astype("int64")})
    return summarize


def heavy_hitters(df: DataFrame, key: str, share: float = 0.01, counters: int = 10_000,
                  count_name: str = "view_count") -> DataFrame:
    """Keys holding at least ``share`` of all rows, with estimated counts.

    Every key at or above ``share`` is reported. A key is reported when its
    estimate reaches ``share`` minus the worst-case undercount, so keys well
    below the share (by more than ``1 / counters`` of the total) never are.
    """
    schema = f"{key} BIGINT, count BIGINT"
    rows = df.select(key)
    summaries = rows.mapInPandas(misra_gries_summaries(key, counters), schema)
    total = rows.agg(F.count(F.lit(1))).scalar()
    merged = summaries.groupBy(key).agg(F.sum("count").alias("estimate"))
    slack = total / F.lit(counters + 1)
    return (merged.where(F.col("estimate") >= total * F.lit(share) - slack)
            .select(key, F.col("estimate").cast("double").alias(count_name)))


def quantiles(df: DataFrame, value: str, probabilities: list[float], names: list[str],
              count_name: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (rank error about 1/accuracy) and an exact count."""
    qs = F.percentile_approx(value, probabilities, accuracy)
    row = df.agg(F.count(value).alias(count_name), qs.alias("qs"))
    return row.select(F.col(count_name).cast("bigint"),
                      *[F.col("qs")[i].cast("double").alias(n) for i, n in enumerate(names)])
