"""Merging batches into a keyed Parquet table, exactly once per batch.

The table is partitioned by a ``bucket`` column derived from the key, so a
batch rewrites only the buckets it touches. Applying batch ``b``:

1. If ``_commits/b`` exists the batch was applied already; nothing happens.
2. Unless ``_staging/batch=b`` holds a complete result, the touched buckets
   of the table are read, combined with the batch's contribution by
   ``combine`` and written there. They are read before anything of the
   batch is written, so a retry recomputes from the same state.
3. The staged buckets replace the table's buckets (dynamic partition
   overwrite), then the commit marker is written.

A failure at any point leaves the table as if the batch had not run, or
leads a retry to re-apply the same staged buckets, so every batch counts
once. ``combine`` must be associative, which also makes the result
independent of how the input is split into batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import path_exists

# Buckets that a task writes side by side; it sorts only the rows of further ones.
OPEN_FILES = 64


@contextmanager
def files_open_together(spark: SparkSession, most: int) -> Iterator[None]:
    """Let a task write up to ``most`` partitions of a table side by side, instead of sorting its rows first."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, most)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def upsert_batch(spark: SparkSession, table_dir: str, contribution: DataFrame, batch_id: int,
                 combine: Callable[[DataFrame], DataFrame], key: str) -> bool:
    """Merge one batch's ``contribution`` (with a ``bucket`` column) into the table.

    The table's rows are brought to those of the batch by ``key``, one of the columns that
    ``combine`` groups by; a contribution that lies together by ``key`` stays where it is.
    Returns False when the batch had already been applied.
    """
    commit = f"{table_dir}/_commits/batch={batch_id}"
    if path_exists(spark, commit):
        return False
    staged = f"{table_dir}/_staging/batch={batch_id}"
    data = f"{table_dir}/data"
    if not path_exists(spark, f"{staged}/_SUCCESS"):
        merged = contribution
        if path_exists(spark, data):
            touched = F.broadcast(contribution.select("bucket").distinct())  # few, whatever the batch's size
            current = spark.read.schema(contribution.schema).parquet(data).join(touched, "bucket", "left_semi")
            merged = current.repartition(key).unionByName(contribution)
        combine(merged).write.mode("overwrite").parquet(staged)
    with files_open_together(spark, OPEN_FILES):
        (spark.read.parquet(staged).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(data))
    spark.createDataFrame([(batch_id,)], "batch_id BIGINT").write.mode("overwrite").parquet(commit)
    return True


def read_table_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    # Batches without rows leave no data files, so the schema comes from what they staged.
    schema = spark.read.parquet(f"{table_dir}/_staging").drop("batch").schema
    return spark.read.schema(schema).parquet(f"{table_dir}/data").drop("bucket")


def hash_bucket(col: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int").alias("bucket")
