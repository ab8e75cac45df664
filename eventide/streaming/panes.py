"""Streaming counts per key and sliding window, kept per pane.

A row lies in 12 or 120 sliding windows. Instead of a count for each of them, the state
holds one count per key and pane, one slide long. When the watermark closes windows, the
batch operator (``eventide.operators.windows``) makes their counts from the panes. All
work is Spark SQL, so a large backlog spills instead of filling a worker.

The watermark trails the highest event time seen, and every row advances it, counted or
not. A window is written once, in the micro-batch that moves the watermark to its end or
past it. A row behind the watermark is lost to windows that have closed but still counts
in those that are open.

Micro-batch ``b`` reads what ``b - 1`` left and writes only folders of its own, so one
that is repeated after a failure gives the same result again and nothing is lost
or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.columns import epoch_ms
from eventide.operators.windows import counts_of_panes, duration_seconds, pane_of
from eventide.session import path_exists, remove_made
from eventide.streaming.sinks import start_batches, write_batch_once

STATE = ["panes", "clock"]


def closed_windows(arrived: DataFrame, batch_id: int, key: str, counted: Column, state_path: str,
                   size: str, slide: str, delay_ms: int, best: int | None = None) -> tuple[DataFrame, int | None]:
    """Add a micro-batch to the panes; returns the counts of the windows it closes and the highest event time.

    The micro-batch is read once: panes also keep their latest event time, and rows that
    do not count have panes of their own, with a count of 0, until the next micro-batch.
    """
    spark, slide_s = arrived.sparkSession, duration_seconds(slide)
    length = duration_seconds(size) // slide_s
    panes = (arrived.where(F.col("event_time").isNotNull())
             .groupBy(F.when(counted, F.col(key)).alias(key), pane_of(F.col("event_time"), slide_s).alias("pane"))
             .agg(F.count_if(counted).alias("n"), F.max(epoch_ms(F.col("event_time"))).alias("latest")))
    before, closed = f"{state_path}/clock/batch={batch_id - 1}", None
    highest = spark.read.parquet(before).first()[0] if path_exists(spark, before) else None
    if highest is not None:
        closed = (highest - delay_ms) // (slide_s * 1000)  # the last window that has closed
        left = spark.read.schema(panes.schema).parquet(f"{state_path}/panes/batch={batch_id - 1}")
        panes = (panes.unionByName(left.where("n > 0")).where(F.col("pane") + length > closed)
                 .groupBy(key, "pane").agg(F.sum("n").alias("n"), F.max("latest").alias("latest")))
    panes = write_batch_once(panes, f"{state_path}/panes", batch_id)
    latest = panes.agg(F.max("latest")).first()[0]
    highest = max((t for t in (highest, latest) if t is not None), default=None)
    closing = (highest - delay_ms) // (slide_s * 1000) if highest is not None else -(1 << 62)
    ended = panes.where((F.col("pane") < closing) & (F.col("n") > 0)).drop("latest")
    return counts_of_panes(ended, [key], slide_s, length, "view_count", closed, closing, best), highest


def start_window_counts(rows: DataFrame, key: str, write: Callable[[DataFrame, int], None], state_path: str,
                        checkpoint: str, size: str = "60 minutes", slide: str = "5 minutes", delay_ms: int = 1,
                        counted: Column | None = None, best: int | None = None,
                        trigger: dict | None = None) -> StreamingQuery:
    """Hand ``key, window_end_ms, view_count`` of the windows that each micro-batch closes to ``write``.

    ``rows`` has ``key`` and ``event_time``; those where ``counted`` does not hold only
    advance the watermark, those without a time do nothing. ``size`` is a whole number of slides. ``write`` also gets the
    micro-batch's number and must bear repeats; where it only ranks the ``best`` keys of a
    window, most others can be left out. ``state_path`` belongs to this query, like its
    checkpoint.
    """
    made: list[int] = []

    def count(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts, highest = closed_windows(batch, batch_id, key, F.lit(True) if counted is None else counted, state_path,
                                         size, slide, delay_ms, best)
        write(counts, batch_id)
        write_batch_once(spark.createDataFrame([(highest,)], "highest_ms BIGINT"), f"{state_path}/clock", batch_id)
        made.append(batch_id)
        while made[0] < batch_id - 1:  # the one before may be needed again after a failure
            old = made.pop(0)
            for part in STATE:
                remove_made(spark, f"{state_path}/{part}/batch={old}")

    return start_batches(rows, count, checkpoint, trigger=trigger)
