"""Text files of lines: the scan the file jobs start from and the matching sink.

``read_lines`` yields one row per line with the line break removed; LF, CR LF
and a lone CR all end a line, and no header is skipped. ``write_lines``
writes one newline-terminated line per row, in each task's row order.

Spark reads a large file as several blocks at once, so no task knows a line's
number in its file. ``with_line_numbers`` gives it to the few lines that need
it: a line's place in its block, after the lines of the file's earlier blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PLACE = ["file_path", "block_start", "place"]  # where a line was read; ``place`` grows within a block


def read_lines(spark: SparkSession, path: str, with_place: bool = False) -> DataFrame:
    """Lines of every text file under ``path`` as a ``value`` column.

    ``with_place`` adds the ``PLACE`` columns. They hold for this one scan:
    write them with the lines before they are used.
    """
    df = spark.read.text(path)
    if with_place:
        return df.select(F.col("_metadata.file_path").alias("file_path"),
                         F.col("_metadata.file_block_start").alias("block_start"),
                         F.monotonically_increasing_id().alias("place"), "value")
    return df


def with_line_numbers(some: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``line_no``, from 1 in each file, to ``some`` of the ``lines`` read with their place."""
    blocks = lines.groupBy("file_path", "block_start").agg(
        F.count(F.lit(1)).alias("size"), F.min("place").alias("first"))
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("file_path", "block_start", "first",
                           F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    numbered = some.join(starts, ["file_path", "block_start"])
    return (numbered.withColumn("line_no", F.col("before") + F.col("place") - F.col("first") + 1)
            .drop("block_start", "place", "first", "before"))


def write_lines(lines: DataFrame, path: str, order_col: str | None = None) -> None:
    """Write the ``value`` column as text files, one line per row.

    With ``order_col`` each file is written in that column's order (a sort
    within each task, no shuffle).
    """
    if order_col:
        lines = lines.sortWithinPartitions(order_col)
    lines.select("value").write.text(path)
