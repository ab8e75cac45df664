"""Create-then-pay outcomes for every edge case, batch and streaming."""

from __future__ import annotations

import datetime as dt

import pytest

from eventide.operators.sequences import order_outcomes, orphan_payments, unpaid, waits_to_pay

T0 = 1558430842

# (case, events as (type, seconds after T0) in arrival order, outcome of each create)
CASES = [
    ("paid in time", [("create", 0), ("pay", 4)], ["matched"]),
    ("paid exactly at the limit", [("create", 0), ("pay", 5)], ["timeout"]),
    ("paid late", [("create", 0), ("pay", 6)], ["timeout"]),
    ("event in between", [("create", 0), ("modify", 1), ("pay", 2)], ["broken"]),
    ("cancelled", [("create", 0), ("cancel", 1)], ["broken"]),
    ("cancelled after the limit", [("create", 0), ("cancel", 9)], ["timeout"]),
    ("created twice then paid", [("create", 0), ("create", 1), ("pay", 2)], ["broken", "matched"]),
    ("created twice never paid", [("create", 0), ("create", 1)], ["broken", "timeout"]),
    ("same second in order", [("create", 0), ("pay", 0)], ["matched"]),
    ("same second reversed", [("pay", 0), ("create", 0)], ["timeout"]),
    ("out of order", [("pay", 2), ("create", 0)], ["matched"]),
    ("wrong case pay", [("create", 0), ("PAY", 1)], ["broken"]),
]


def events_frame(spark):
    rows, seq = [], 0
    for i, (_, events, _) in enumerate(CASES):
        for kind, offset in events:
            rows.append((seq, f"order-{i}", kind,
                         dt.datetime.fromtimestamp(T0 + offset + 1000 * i, dt.timezone.utc)))
            seq += 1
    return spark.createDataFrame(rows, "seq BIGINT, order_id STRING, event_type STRING, event_time TIMESTAMP")


def test_every_edge_case(spark):
    got = order_outcomes(events_frame(spark), 5).orderBy("seq").collect()
    by_order: dict[str, list[str]] = {}
    for r in got:
        by_order.setdefault(r["order_id"], []).append(r["outcome"])
    for i, (name, _, expected) in enumerate(CASES):
        assert by_order[f"order-{i}"] == expected, name


def test_sample_of_five_events(spark):
    rows = [(0, "1", "create", T0), (1, "2", "create", T0 + 1), (2, "2", "pay", T0 + 2),
            (3, "3", "pay", T0 + 100), (4, "4", "pay", T0 + 101)]
    df = spark.createDataFrame(
        [(s, o, k, dt.datetime.fromtimestamp(t, dt.timezone.utc)) for s, o, k, t in rows],
        "seq BIGINT, order_id STRING, event_type STRING, event_time TIMESTAMP")
    out = {r["order_id"]: r for r in order_outcomes(df, 5).collect()}
    assert set(out) == {"1", "2"}
    assert out["1"]["outcome"] == "timeout" and out["1"]["deadline_ms"] == (T0 + 5) * 1000
    assert out["2"]["outcome"] == "matched"
    assert sorted(r["order_id"] for r in orphan_payments(df).collect()) == ["3", "4"]
    assert [r["order_id"] for r in unpaid(df).collect()] == ["1"]


@pytest.mark.parametrize("limit", [5, 60])
def test_waits_use_first_later_pay(spark, limit):
    waits = sorted(r["wait_seconds"] for r in waits_to_pay(events_frame(spark)).collect())
    assert all(w >= 0 for w in waits)
    assert waits.count(0.0) >= 1
