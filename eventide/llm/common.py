"""Helpers shared by the text and vector operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import new_run_dir
from eventide.sources.tables import read_table

DOCUMENTS = "documents"
ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the lower 33 bits


@lru_cache(maxsize=1)
def worker_model(build: Callable[[str], Any], path: str) -> Any:
    """``build(path)`` once per Python worker, which keeps one model at a time.

    Tasks of other text operators call ``worker_model.cache_clear()`` first, so
    that a model's cached words don't take the memory their texts need.
    """
    return build(path)


def few_rows(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The batches in slices, so that copies of texts take little memory at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DOCUMENTS)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Cuts the lineage, so a lost executor costs a reread and not the steps
    before, and pins what a retried task could otherwise compute anew.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_id(docs: DataFrame, name: str) -> DataFrame:
    """Add a column that tells rows apart: ``doc_id``, where it does so itself.

    If ids repeat or are null, the rows are numbered and written, so that a
    later read or a retried task finds the same numbers.
    """
    if docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        return docs.withColumn(name, F.col("doc_id"))
    return saved(docs.withColumn(name, F.monotonically_increasing_id()), "numbered_documents")


def with_position(df: DataFrame, order: list[Column], position: str, name: str) -> DataFrame:
    """Add each row's place (from 0) in the order of the whole table.

    One range-partitioned sort numbers the rows of each partition; the rows
    before a partition come from a table with one row per partition. No task
    sees more than its range, and ties in ``order`` are split between tasks
    only if the order ends in a column that tells rows apart.
    """
    numbered = saved(df.orderBy(*order).withColumn("_row", F.monotonically_increasing_id()), name)
    part = F.shiftright("_row", ROW_BITS)
    sizes = numbered.groupBy(part.alias("_part")).agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_start"))
    inside = F.col("_row").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return (numbered.withColumn("_part", part)
            .join(F.broadcast(starts), "_part")  # one row per sort partition
            .withColumn(position, F.col("_start") + inside)
            .drop("_part", "_start", "_row"))


def with_others_aside(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``step`` to ``doc_id`` and ``text`` while all other columns wait in one.

    The result has the columns of ``docs``, so that none is lost or changed where
    its name is one that ``step`` uses itself.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    waiting = F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)))
    done = step(docs.select("doc_id", "text", waiting.alias("others")))
    places = {c: F.col(f"others.c{i}").alias(c) for i, c in enumerate(others)}
    return done.select(*(places.get(c, F.col(c)) for c in docs.columns))
