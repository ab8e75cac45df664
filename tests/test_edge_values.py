"""Values at the edges of what parsers and merges accept; all made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventide.functions.columns import floor_div
from eventide.operators.graph import connected_components
from eventide.operators.ingest import decode_records, parse_access_lines, parse_behavior_lines, type_order_events
from eventide.plans.tables import merge_behavior_batch, read_item_counts
from eventide.sources.tables import BEHAVIOR_LOG_SCHEMA, TOPIC_RECORD_SCHEMA

SMALLEST = -2**63


def test_smallest_integer_is_a_bad_time(spark):
    lines = spark.createDataFrame([(1, f"1,2,3,pv,{SMALLEST}"), (2, "1,2,3,pv,10")], "line_no BIGINT, value STRING")
    assert {r["line_no"]: r["ok"] for r in parse_behavior_lines(lines).collect()} == {1: False, 2: True}


def test_line_breaks_after_a_time_are_not_trimmed(spark):
    times = ["10", " 10 ", "10\n", "10\r", "10\r\n", str(SMALLEST)]
    events = spark.createDataFrame([(i, "o", "pay", t) for i, t in enumerate(times)],
                                   "seq BIGINT, order_id STRING, event_type STRING, event_time STRING")
    assert [r["ok"] for r in type_order_events(events).orderBy("seq").collect()] == [True, True, False, False, False, False]
    now = dt.datetime(2026, 3, 2)
    records = spark.createDataFrame([(None, v, "t", 0, i, now, 0) for i, v in enumerate([b"1,2,3,pv,10", b"1,2,3,pv,10\n"])],
                                    TOPIC_RECORD_SCHEMA)
    assert [r["ok"] for r in decode_records(records).orderBy("offset").collect()] == [True, False]
    requests = [f"1.1.1.1 - - 2/3/2026:1:5:3{end} +0000 GET /a" for end in ("", "\r", "\n")]
    lines = spark.createDataFrame(list(enumerate(requests)), "line_no BIGINT, value STRING")
    assert [r["ok"] for r in parse_access_lines(lines).orderBy("line_no").collect()] == [True, False, False]


def test_log_lines_are_split_once_and_their_times_checked(spark, capsys):
    times = {"2/3/2026:1:5:3": 1772413503, "02/03/2026:01:05:03": 1772413503, "29/2/2024:0:0:0": 1709164800, "29/2/2023:0:0:0": None,
             "1/13/2026:0:0:0": None, "1/1/2026:24:0:0": None, "1/1/2026:0:0:60": None, "2026-3-2": None, "": None}
    lines = spark.createDataFrame([(i, f"1.1.1.1 - - {t} +0000 GET /a b c") for i, t in enumerate(times)], "line_no BIGINT, value STRING")
    parsed = parse_access_lines(lines)
    rows = parsed.select("url", "ok", F.unix_seconds("event_time").alias("s")).orderBy("line_no").collect()
    assert [(r["url"], r["ok"], r["s"]) for r in rows] == [("/a", s is not None, s) for s in times.values()]
    parsed.explain()
    assert capsys.readouterr().out.count("split(value") == 1


def test_floor_division_is_exact_for_large_values(spark):
    values = [9_223_372_036_854_775_807, 9_007_199_254_740_993_000_001 % 2**62, -1, -1_000_001]
    df = spark.createDataFrame([(v,) for v in values], "v BIGINT")
    assert [r[0] for r in df.select(floor_div(F.col("v"), 1_000_000)).collect()] == [v // 1_000_000 for v in values]


def test_merge_survives_a_batch_without_views_and_a_file_url(spark, tmp_path):
    table = f"file:{tmp_path}/counts"
    at = dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc)
    for batch, behavior in enumerate(["buy", "pv", "pv"]):
        rows = spark.createDataFrame([(1, 7, 1, behavior, at)], BEHAVIOR_LOG_SCHEMA)
        assert merge_behavior_batch(spark, table, rows, batch)
        assert not merge_behavior_batch(spark, table, rows, batch)
    counts = read_item_counts(spark, table).collect()
    assert len(counts) == 12 and {(r["item_id"], r["view_count"]) for r in counts} == {(7, 2)}


def test_a_long_chain_is_one_component(spark):
    pairs = [(i, f"link{i}") for i in range(300)] + [(i + 1, f"link{i}") for i in range(300)]
    found = connected_components(spark, spark.createDataFrame(pairs, "node INT, via STRING")).collect()
    assert {(r["component"], r["size"]) for r in found} == {(0, 301)}
