"""Order event sequences: create-then-pay matching and related questions.

A ``create`` is resolved by the very next event of the same order, in
(event time, seq) order:

* ``matched`` - the next event is a ``pay`` less than the limit later;
* ``timeout`` - there is no next event, or it comes at or after the deadline;
* ``broken``  - anything else (another create, a cancel, ``PAY``...).

The next event is found per order and time bucket, with the first event of
the following bucket carried over from a small per-(order, bucket) table
(``eventide.operators.ordered``), so a retry loop that piles events onto one
order is sorted in many small groups rather than one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.columns import epoch_ms, hour_start
from eventide.operators.ordered import first_later, next_in_sequence

CREATE = "create"
PAY = "pay"


def order_outcomes(events: DataFrame, limit_seconds: int = 5) -> DataFrame:
    """One row per create with its outcome, deadline and the next event.

    Columns: order_id, seq, start_ms, deadline_ms, outcome, next_seq, next_ms.
    Types compare exactly; no event is filtered out before the next event is
    found, since any event can break a sequence.
    """
    with_next = next_in_sequence(events, "order_id", "event_time", "seq", ["event_type"])
    nxt = with_next.select(
        "order_id", "seq", "event_type", "event_time",
        F.col("next.event_type").alias("next_type"), F.col("next.event_time").alias("next_time"),
        F.col("next.seq").alias("next_seq"))
    start_ms = epoch_ms(F.col("event_time"))
    deadline_ms = start_ms + F.lit(limit_seconds * 1000)
    next_ms = epoch_ms(F.col("next_time"))
    outcome = (F.when(F.col("next_time").isNull() | (next_ms >= deadline_ms), F.lit("timeout"))
               .when(F.col("next_type") == F.lit(PAY), F.lit("matched"))
               .otherwise(F.lit("broken")))
    return (nxt.where(F.col("event_type") == F.lit(CREATE))
            .select("order_id", "seq", start_ms.alias("start_ms"), deadline_ms.alias("deadline_ms"),
                    outcome.alias("outcome"), "next_seq", next_ms.alias("next_ms")))


def timeouts(outcomes: DataFrame) -> DataFrame:
    return (outcomes.where(F.col("outcome") == "timeout")
            .select("order_id", "seq", "start_ms", "deadline_ms"))


def paid(outcomes: DataFrame) -> DataFrame:
    """Matched creates with the pay that follows them and the delay."""
    return (outcomes.where(F.col("outcome") == "matched")
            .select("order_id", F.col("seq").alias("create_seq"), F.col("next_seq").alias("pay_seq"),
                    "start_ms", F.col("next_ms").alias("pay_ms"),
                    (F.col("next_ms") - F.col("start_ms")).alias("delay_ms")))


def outcome_summary(outcomes: DataFrame) -> DataFrame:
    """Matched, broken and timed-out creates per UTC hour of creation."""
    start = F.timestamp_millis(F.col("start_ms"))
    return (outcomes.groupBy(hour_start(start).alias("hour_start"))
            .agg(*[F.count_if(F.col("outcome") == o).alias(o) for o in ("matched", "broken", "timeout")]))


def unpaid(events: DataFrame) -> DataFrame:
    """Orders with at least one create and no pay at all (exact type match)."""
    is_create = F.col("event_type") == F.lit(CREATE)
    per_order = events.groupBy("order_id").agg(
        F.min(F.when(is_create, F.col("event_time"))).alias("first_create"),
        F.count_if(F.col("event_type") == F.lit(PAY)).alias("pays"),
        F.count(F.lit(1)).alias("events"))
    return (per_order.where(F.col("first_create").isNotNull() & (F.col("pays") == 0))
            .select("order_id", epoch_ms(F.col("first_create")).alias("first_create_ms"), "events"))


def orphan_payments(events: DataFrame) -> DataFrame:
    """Pays with no create of the same order earlier in (time, seq) order.

    The earliest create of each order comes from an aggregate, then every pay
    is compared with it; no window sorts an order's events.
    """
    creates = (events.where(F.col("event_type") == F.lit(CREATE))
               .groupBy("order_id").agg(F.min(F.struct("event_time", "seq")).alias("first_create")))
    pays = events.where(F.col("event_type") == F.lit(PAY))
    joined = pays.join(creates, "order_id", "left")
    first = F.col("first_create")
    earlier = (first["event_time"] < F.col("event_time")) | (
        (first["event_time"] == F.col("event_time")) & (first["seq"] < F.col("seq")))
    return (joined.where(first.isNull() | ~earlier)
            .select("order_id", "seq", epoch_ms(F.col("event_time")).alias("pay_ms")))


def waits_to_pay(events: DataFrame) -> DataFrame:
    """Seconds from each create to the first later pay of its order, if any."""
    with_pay = first_later(events, "order_id", "event_time", "seq",
                           F.col("event_type") == F.lit(PAY), "next_pay")
    return (with_pay.where((F.col("event_type") == F.lit(CREATE)) & F.col("next_pay").isNotNull())
            .select((F.unix_micros(F.col("next_pay")) - F.unix_micros(F.col("event_time")))
                    .alias("wait_us"))
            .select((F.col("wait_us") / F.lit(1_000_000.0)).alias("wait_seconds")))


def latest_status(events: DataFrame) -> DataFrame:
    """Each order's latest event by (time, seq) and its event count."""
    per_order = events.groupBy("order_id").agg(
        F.max(F.struct("event_time", "seq", "event_type")).alias("last"),
        F.count(F.lit(1)).alias("events"))
    return per_order.select("order_id", F.col("last.event_type").alias("status"),
                            F.col("last.event_time").alias("status_time"),
                            F.col("last.seq").alias("last_seq"), "events")
