"""Scripted micro-batches through the streaming jobs.

Each step is written as a new file; the file stream takes it as one
micro-batch. The checks cover emission once per closed window, late rows,
ties, non-views advancing event time, restarts from the checkpoint and the
order matcher's agreement with the batch outcomes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from eventide.operators.sequences import order_outcomes
from eventide.sources.tables import BEHAVIOR_LOG_SCHEMA
from eventide.streaming import orders
from eventide.streaming.panes import closed_windows

T = 1511658000  # 01:00:00 UTC; steps give seconds after it
ITEMS = {"a": 1, "b": 2, "c": 3, "late": 4, "z": 5, "gone": 6}
SCRIPT = [
    [("a", 10), ("a", 20), ("b", 30)],
    [("c", 300)],
    [("c", 301)],
    [("late", 40)],
    [("z", 5000)],
    [("gone", 50)],
]


class Script:
    """Feeds behavior rows to a file stream one micro-batch at a time."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.input = f"{folder}/input"
        spark.createDataFrame([], BEHAVIOR_LOG_SCHEMA).write.mode("overwrite").parquet(self.input)

    def stream(self):
        return self.spark.readStream.schema(BEHAVIOR_LOG_SCHEMA).parquet(self.input)

    def push(self, rows, behavior="pv"):
        data = [(0, ITEMS[item], 1, behavior, dt.datetime.fromtimestamp(T + s, dt.timezone.utc))
                for item, s in rows]
        self.spark.createDataFrame(data, BEHAVIOR_LOG_SCHEMA).write.mode("append").parquet(self.input)


ORDER_SCHEMA = "seq BIGINT, order_id STRING, event_type STRING, event_time TIMESTAMP"
FAR = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)


def order_alerts(spark, folder):
    """Run the matcher over all order events that have arrived in ``folder/input``."""
    stream = spark.readStream.schema(ORDER_SCHEMA).parquet(f"{folder}/input")
    query = orders.start_order_alerts(stream, f"{folder}/alerts", f"{folder}/matches", f"{folder}/state", f"{folder}/ck")
    query.processAllAvailable()
    query.stop()


def push(events, folder):
    events.write.mode("append").parquet(f"{folder}/input")


def batch_outcomes(events):
    outcomes = order_outcomes(events, 5).where(F.col("outcome") != "broken")
    return sorted(tuple(r) for r in outcomes.select("order_id", "seq", "start_ms", "deadline_ms", "outcome").collect())


def test_a_micro_batch_is_read_once(spark, tmp_path):
    reads = spark.sparkContext.accumulator(0)

    def seen(item):
        reads.add(1)
        return item

    at = [dt.datetime.fromtimestamp(T + s, dt.timezone.utc) for s in (0, 10, 9000)]
    rows = spark.createDataFrame([(1, "pv", at[0]), (1, "pv", at[1]), (2, "buy", at[2])], "item_id BIGINT, behavior STRING, event_time TIMESTAMP")
    rows = rows.withColumn("item_id", F.udf(seen, "BIGINT")("item_id"))
    counts, highest = closed_windows(rows, 0, "item_id", F.col("behavior") == "pv", str(tmp_path), "60 minutes", "5 minutes", 1)
    assert highest == (T + 9000) * 1000  # a row that does not count still moves the clock
    assert {(r["item_id"], r["view_count"]) for r in counts.collect()} == {(1, 2)} and counts.count() == 12
    assert reads.value == 3
