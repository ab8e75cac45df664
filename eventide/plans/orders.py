"""Jobs over raw order lifecycle events (``order_events``).

Events arrive as three strings plus an arrival ``seq``; they are typed first
(see ``eventide.operators.ingest.type_order_events``) and events whose time
cannot be read are set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.columns import floor_div
from eventide.operators import sequences
from eventide.operators.ingest import bad_order_events, good_order_events, type_order_events
from eventide.operators.ordered import prior_max
from eventide.operators.payment_model import create_features, fit_and_score
from eventide.operators.quality import busiest_keys, first_by
from eventide.operators.sketches import quantiles
from eventide.session import new_run_dir
from eventide.sources.tables import ORDER_EVENTS, read_table

LIMIT_SECONDS = 5


def raw_order_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ORDER_EVENTS)


def typed_order_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return good_order_events(type_order_events(raw_order_events(spark, base_dir)))


def order_events_typed(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed order events; those with unusable times are set aside under
    ``out_dir`` with their seq and raw text."""
    out_dir = out_dir or new_run_dir(spark, "order_events_typed")
    typed = type_order_events(raw_order_events(spark, base_dir))
    bad_order_events(typed).write.parquet(f"{out_dir}/unusable_events")
    return good_order_events(typed)


def unusable_order_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order events whose time cannot be read, with their seq and raw text."""
    return bad_order_events(type_order_events(raw_order_events(spark, base_dir)))


def order_outcomes(spark: SparkSession, base_dir: str, limit_seconds: int = LIMIT_SECONDS) -> DataFrame:
    """Outcome of every create: matched, broken or timeout."""
    out = sequences.order_outcomes(typed_order_events(spark, base_dir), limit_seconds)
    return out.select("order_id", "seq", "start_ms", "deadline_ms", "outcome")


def order_timeout_alerts(spark: SparkSession, base_dir: str, limit_seconds: int = LIMIT_SECONDS,
                         out_dir: str | None = None) -> DataFrame:
    """Batch timeout alerts: creates not followed by a pay within the limit.

    Unusable events go to a quarantine table and alerts to an alert table,
    both under ``out_dir`` (a fresh folder in the shared folder by default);
    the alert table is returned.
    """
    out_dir = out_dir or new_run_dir(spark, "order_timeout_alerts")
    typed = type_order_events(raw_order_events(spark, base_dir))
    bad_order_events(typed).write.mode("overwrite").parquet(f"{out_dir}/unusable_events")
    alerts = sequences.timeouts(sequences.order_outcomes(good_order_events(typed), limit_seconds))
    alerts.write.mode("overwrite").parquet(f"{out_dir}/alerts")
    return spark.read.parquet(f"{out_dir}/alerts")


def paid_orders(spark: SparkSession, base_dir: str, limit_seconds: int = LIMIT_SECONDS) -> DataFrame:
    """Matched creates with their pay and the delay between them."""
    return sequences.paid(sequences.order_outcomes(typed_order_events(spark, base_dir), limit_seconds))


def unpaid_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders with a create and no pay at any time."""
    return sequences.unpaid(typed_order_events(spark, base_dir))


def orphan_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pays with no earlier create of the same order."""
    return sequences.orphan_payments(typed_order_events(spark, base_dir))


def order_outcome_summary(spark: SparkSession, base_dir: str, limit_seconds: int = LIMIT_SECONDS) -> DataFrame:
    """Matched, broken and timed-out creates per UTC hour of creation."""
    return sequences.outcome_summary(
        sequences.order_outcomes(typed_order_events(spark, base_dir), limit_seconds))


def distinct_order_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop redelivered events: keep the smallest seq per (order, type, time text)."""
    return first_by(raw_order_events(spark, base_dir), ["order_id", "event_type", "event_time"], "seq")


def busy_orders(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The n orders with the most raw events and their distinct event types."""
    return busiest_keys(raw_order_events(spark, base_dir), "order_id", n, "event_type")


def order_late_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events behind the highest event time of all earlier events in seq order.

    With a 1 ms watermark delay such an event would be dropped: late means at
    or before the earlier maximum minus 1 ms.
    """
    typed = typed_order_events(spark, base_dir).withColumn("t_us", F.unix_micros("event_time"))
    scanned = prior_max(typed, [], "seq", "t_us", "prior_us")
    late = scanned.where(F.col("t_us") <= F.col("prior_us") - F.lit(1000))
    return late.select("seq", "order_id", "event_type", "event_time",
                       floor_div(F.col("prior_us") - F.col("t_us"), 1_000_000).alias("behind_seconds"))


def time_to_pay_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of the wait from create to first later pay."""
    waits = sequences.waits_to_pay(typed_order_events(spark, base_dir))
    return quantiles(waits, "wait_seconds", [0.5, 0.9, 0.99], ["p50", "p90", "p99"], "waits")


def order_status_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order's latest event and event count, computed in one pass."""
    return sequences.latest_status(typed_order_events(spark, base_dir))


# --- result SQL (DuckDB, tables registered as views under their names) -----

TYPED_ORDER_EVENTS_SQL = """
SELECT seq, order_id, event_type,
       to_timestamp(TRY_CAST(trim(event_time, ' ') AS BIGINT)) AS event_time,
       TRY_CAST(trim(event_time, ' ') AS BIGINT) * 1000000 AS t_us
FROM order_events
WHERE regexp_full_match(event_time, ' *[+-]?[0-9]+ *')
  AND TRY_CAST(trim(event_time, ' ') AS BIGINT) IS NOT NULL
"""

ORDER_EVENTS_TYPED_SQL = f"SELECT seq, order_id, event_type, event_time FROM ({TYPED_ORDER_EVENTS_SQL})"

_NEXT_EVENT_SQL = f"""
SELECT *, lead(event_type) OVER w AS next_type, lead(t_us) OVER w AS next_us,
       lead(seq) OVER w AS next_seq
FROM ({TYPED_ORDER_EVENTS_SQL}) e
WINDOW w AS (PARTITION BY order_id ORDER BY t_us, seq)
"""

_OUTCOMES_WITH_NEXT_SQL = f"""
SELECT order_id, seq, t_us // 1000 AS start_ms, t_us // 1000 + 5000 AS deadline_ms,
       CASE WHEN next_us IS NULL OR next_us // 1000 >= t_us // 1000 + 5000 THEN 'timeout'
            WHEN next_type = 'pay' THEN 'matched' ELSE 'broken' END AS outcome,
       next_seq, next_us // 1000 AS next_ms
FROM ({_NEXT_EVENT_SQL}) n WHERE event_type = 'create'
"""

ORDER_OUTCOMES_SQL = f"""
SELECT order_id, seq, start_ms, deadline_ms, outcome FROM ({_OUTCOMES_WITH_NEXT_SQL}) o
"""

ORDER_TIMEOUT_ALERTS_SQL = f"""
SELECT order_id, seq, start_ms, deadline_ms FROM ({ORDER_OUTCOMES_SQL}) o WHERE outcome = 'timeout'
"""

PAID_ORDERS_SQL = f"""
SELECT order_id, seq AS create_seq, next_seq AS pay_seq, start_ms, next_ms AS pay_ms,
       next_ms - start_ms AS delay_ms
FROM ({_OUTCOMES_WITH_NEXT_SQL}) o WHERE outcome = 'matched'
"""

UNPAID_ORDERS_SQL = f"""
SELECT order_id, min(t_us) FILTER (WHERE event_type = 'create') // 1000 AS first_create_ms,
       count(*) AS events
FROM ({TYPED_ORDER_EVENTS_SQL}) e GROUP BY order_id
HAVING count(*) FILTER (WHERE event_type = 'create') > 0
   AND count(*) FILTER (WHERE event_type = 'pay') = 0
"""

ORPHAN_PAYMENTS_SQL = f"""
WITH e AS ({TYPED_ORDER_EVENTS_SQL})
SELECT p.order_id, p.seq, p.t_us // 1000 AS pay_ms FROM e p
WHERE p.event_type = 'pay' AND NOT EXISTS (
  SELECT 1 FROM e c WHERE c.order_id = p.order_id AND c.event_type = 'create'
    AND (c.t_us < p.t_us OR (c.t_us = p.t_us AND c.seq < p.seq)))
"""

ORDER_OUTCOME_SUMMARY_SQL = f"""
SELECT make_timestamp(start_ms // 3600000 * 3600000000) AS hour_start,
       count(*) FILTER (WHERE outcome = 'matched') AS matched,
       count(*) FILTER (WHERE outcome = 'broken') AS broken,
       count(*) FILTER (WHERE outcome = 'timeout') AS timeout
FROM ({ORDER_OUTCOMES_SQL}) o GROUP BY ALL
"""

DISTINCT_ORDER_EVENTS_SQL = """
SELECT seq, order_id, event_type, event_time FROM order_events
QUALIFY row_number() OVER (PARTITION BY order_id, event_type, event_time ORDER BY seq) = 1
"""

BUSY_ORDERS_SQL = """
SELECT row_number() OVER (ORDER BY events DESC, order_id) AS rank, order_id, events, distinct_types
FROM (SELECT order_id, count(*) AS events, count(DISTINCT event_type) AS distinct_types
      FROM order_events GROUP BY order_id)
QUALIFY rank <= 20
"""

ORDER_STATUS_TABLE_SQL = f"""
SELECT order_id, arg_max(event_type, (t_us, seq)) AS status, max(event_time) AS status_time,
       arg_max(seq, (t_us, seq)) AS last_seq, count(*) AS events
FROM ({TYPED_ORDER_EVENTS_SQL}) e GROUP BY order_id
"""

ORDER_LATE_EVENTS_SQL = f"""
SELECT seq, order_id, event_type, event_time, (prior_us - t_us) // 1000000 AS behind_seconds
FROM (SELECT *, max(t_us) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_us
      FROM ({TYPED_ORDER_EVENTS_SQL}) e)
WHERE t_us <= prior_us - 1000
"""


def order_payment_model(spark: SparkSession, base_dir: str, limit_seconds: int = LIMIT_SECONDS) -> DataFrame:
    """Held-out creates scored with the learned chance of being paid in time."""
    # The split, the fit and the scores all read the features: work them out once.
    folder = f"{new_run_dir(spark, 'order_payment_model')}/features"
    create_features(typed_order_events(spark, base_dir), limit_seconds).write.parquet(folder)
    return fit_and_score(spark.read.parquet(folder))
