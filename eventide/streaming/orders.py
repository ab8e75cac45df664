"""Streaming create-then-pay matching per order, with event-time timeouts.

Each micro-batch joins the events that are still open from earlier ones, and the
batch matcher (``eventide.operators.sequences``) finds every create's next event.
All work is Spark SQL: a large backlog spills instead of filling a worker, and a
busy order is sorted in many small groups.

The watermark trails the highest event time seen. An event at or behind it on
arrival is dropped. A create is decided once its next event is at or behind the
watermark, because no earlier one can still arrive, or once the watermark has
reached its deadline. What stays open is written for the next micro-batch: undecided
creates and events ahead of the watermark. Orders with nothing pending leave no trace.

Micro-batch ``b`` reads what ``b - 1`` left and writes only folders of its own, so one
that is repeated after a failure gives the same result again and nothing is lost
or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.columns import epoch_ms
from eventide.operators.sequences import order_outcomes
from eventide.session import path_exists, remove_made
from eventide.streaming.sinks import start_batches, write_batch_once

EVENTS = ["seq", "order_id", "event_type", "event_time"]
STATE = ["pool", "creates", "open", "clock"]
OUTCOMES = ["order_id", "seq", "start_ms", "deadline_ms", "outcome"]


def decide_batch(arrived: DataFrame, batch_id: int, state_path: str, alerts_path: str, matches_path: str,
                 limit_seconds: int = 5, delay_ms: int = 1) -> None:
    """Write the timeouts and matches that one micro-batch settles, and what stays open."""
    spark = arrived.sparkSession
    time_ms = epoch_ms(F.col("event_time"))
    before = f"{state_path}/clock/batch={batch_id - 1}"
    highest = spark.read.parquet(before).first()[0] if path_exists(spark, before) else None
    events = arrived.select(EVENTS)
    now = events.agg(F.max(time_ms)).first()[0]
    if highest is not None:
        now = max(highest, now) if now is not None else highest
        open_events = spark.read.schema(events.schema).parquet(f"{state_path}/open/batch={batch_id - 1}")
        events = events.where(time_ms > highest - delay_ms).unionByName(open_events)
    write_batch_once(events, f"{state_path}/pool", batch_id)
    pool = spark.read.schema(events.schema).parquet(f"{state_path}/pool/batch={batch_id}")
    watermark = F.lit(now).cast("long") - delay_ms
    settled = F.coalesce(F.col("next_ms") <= watermark, F.lit(False)) | (F.col("deadline_ms") <= watermark)
    write_batch_once(order_outcomes(pool, limit_seconds).withColumn("settled", settled), f"{state_path}/creates", batch_id)
    creates = spark.read.parquet(f"{state_path}/creates/batch={batch_id}")
    for path, outcome in ((alerts_path, "timeout"), (matches_path, "matched")):
        write_batch_once(creates.where("settled").where(F.col("outcome") == outcome).select(OUTCOMES), path, batch_id)
    waiting = creates.where(~F.col("settled") & (F.col("start_ms") <= watermark)).select("order_id", "seq")
    ahead = pool.where(time_ms > watermark)
    behind = pool.where((time_ms <= watermark) & (F.col("event_type") == "create"))
    write_batch_once(ahead.unionByName(behind.join(waiting, ["order_id", "seq"], "left_semi").select(EVENTS)),
                     f"{state_path}/open", batch_id)
    write_batch_once(spark.createDataFrame([(now,)], "highest_ms BIGINT"), f"{state_path}/clock", batch_id)


def start_order_alerts(events: DataFrame, alerts_path: str, matches_path: str, state_path: str, checkpoint: str,
                       limit_seconds: int = 5, trigger: dict | None = None) -> StreamingQuery:
    """Send creates that time out to the alert table and paid ones to a second table.

    ``events`` is a stream of ``seq, order_id, event_type, event_time``. Creates that
    another event breaks are emitted nowhere. ``state_path`` belongs to this query,
    like its checkpoint.
    """
    made: list[int] = []

    def decide(batch: DataFrame, batch_id: int) -> None:
        decide_batch(batch, batch_id, state_path, alerts_path, matches_path, limit_seconds)
        made.append(batch_id)
        while made[0] < batch_id - 1:  # the one before may be needed again after a failure
            old = made.pop(0)
            for part in STATE:
                remove_made(batch.sparkSession, f"{state_path}/{part}/batch={old}")

    return start_batches(events, decide, checkpoint, trigger=trigger)
