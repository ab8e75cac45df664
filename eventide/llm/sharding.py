"""Shards that each hold every source in the proportion of the whole table.

Rows are shuffled by a seeded hash and ranked within their source; the rank as
a fraction of the source's rows spreads every source evenly over 0 to 1. Cutting
the table, sorted by that fraction, into equal runs gives shards whose sizes
differ by one row at most and whose mixtures match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import documents, with_position


def interleaved_shards(df: DataFrame, stratum: str, key: str, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard).

    ``df`` should be narrow: its rows are sorted twice. Rows with a null
    ``stratum`` form a stratum of their own. Rows with equal keys are told apart
    by their other columns; fully equal rows are interchangeable. Columns named
    ``shard`` or ``slot`` are replaced.
    """
    df = df.drop("shard", "slot")
    shuffled = df.withColumn("_mix", F.xxhash64(F.lit(seed), F.col(key), *(F.col(c) for c in df.columns)))
    shuffled = shuffled.withColumn("_tie", F.monotonically_increasing_id())
    ranked = with_position(shuffled, [F.col(stratum), F.col("_mix"), F.col("_tie")], "_place", "strata")
    sizes = ranked.groupBy(F.col(stratum).alias("_stratum")).agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    spread = (ranked.join(sizes, F.col(stratum).eqNullSafe(F.col("_stratum")))
              .withColumn("_fraction", (F.col("_place") - F.col("_first") + 0.5) / F.col("_rows"))
              .drop("_place", "_stratum", "_first", "_rows"))
    placed = with_position(spread, [F.col("_fraction"), F.col("_mix"), F.col("_tie")], "_place", "shards")
    rows = placed.count()
    shard = F.expr(f"_place * {shards} div {max(rows, 1)}")
    start = F.expr(f"(shard * {rows} + {shards - 1}) div {shards}")  # first place of the shard
    return (placed.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("_place") - start)
            .drop("_place", "_fraction", "_mix", "_tie"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 8 shards of equal row counts and equal source mixture."""
    text = F.coalesce("text", F.lit(""))
    digests = documents(spark, tables_dir).select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = interleaved_shards(digests, "source", "doc_id", shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source")
