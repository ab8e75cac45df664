"""Merged tables, connected components and bounded summaries against exact answers."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from eventide.operators.graph import connected_components
from eventide.operators.quality import behavior_issues, distinct_rows
from eventide.operators.sketches import approx_distinct_per, heavy_hitters, quantiles
from eventide.operators.upsert import files_open_together
from eventide.plans.behavior import item_counts
from eventide.plans.tables import (
    combine_item_counts,
    merge_behavior_batch,
    merge_order_batch,
    read_item_counts,
    read_order_status,
)


def behavior_rows(spark, n=400, seed=3):
    rng = random.Random(seed)
    base = 1772409600
    rows = [(rng.randint(1, 20), rng.choice([1, 1, 1, 2, 3, 4, 5]), None if rng.random() < 0.05 else 7,
             rng.choice(["pv", "pv", "buy", "PV", " pv", None]),
             dt.datetime.fromtimestamp(base + rng.randint(0, 20000), dt.timezone.utc)) for _ in range(n)]
    rows += rows[:10]   # repeated rows
    return spark.createDataFrame(rows, "user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, "
                                       "event_time TIMESTAMP")


@pytest.mark.parametrize("cuts", [1, 3])
def test_item_counts_merge_is_exact_and_idempotent(spark, tmp_path, cuts):
    rows = behavior_rows(spark)
    table = str(tmp_path / f"counts{cuts}")
    slot = F.pmod(F.xxhash64("user_id", "event_time"), F.lit(cuts))
    for i in range(cuts):
        assert merge_behavior_batch(spark, table, rows.where(slot == i), i)
    assert not merge_behavior_batch(spark, table, rows.where(slot == 0), 0)   # a retried batch
    got = sorted(tuple(r) for r in read_item_counts(spark, table).collect())
    assert got == sorted(tuple(r) for r in item_counts(rows).collect())


def test_merged_counts_lie_together_by_item(spark, tmp_path):
    rows, table = behavior_rows(spark), str(tmp_path / "counts")
    for i in range(2):
        merge_behavior_batch(spark, table, rows.where(F.pmod("user_id", F.lit(2)) == i), i)
    files = {}
    for file, *key in spark.read.parquet(f"{table}/_staging/batch=1").select(
            F.input_file_name(), "bucket", "item_id", "window_end_ms").collect():
        files.setdefault(file, []).append(key)
    assert all(keys == sorted(keys) for keys in files.values())
    items = [{item for _, item, _ in keys} for keys in files.values()]
    assert sum(map(len, items)) == len(set().union(*items))  # each in one file


def test_counts_are_summed_in_one_sort(spark, capsys):
    """Rows of a window add up, also without an item, and no task keeps them in a hash table."""
    rows = spark.createDataFrame([(0, 1, 300_000, 2), (0, 1, 300_000, 3), (0, 1, 300_000, 4), (0, 1, 600_000, 1),
                                  (1, 1, 86_400_000, 5), (0, None, 300_000, 6), (0, None, 300_000, 1)],
                                 "bucket INT, item_id BIGINT, window_end_ms BIGINT, view_count BIGINT")
    summed = combine_item_counts(rows)
    summed.explain()
    plan = capsys.readouterr().out
    assert "Aggregate" not in plan
    assert plan.count("Sort [") == 1
    assert sorted(map(tuple, summed.collect()), key=str) == [
        (0, 1, 300_000, 9), (0, 1, 600_000, 1), (0, None, 300_000, 7), (1, 1, 86_400_000, 5)]


def test_partitions_written_side_by_side_are_whole(spark, tmp_path):
    """Also those beyond the number that a task keeps open; the session's setting comes back."""
    staged = spark.range(200).selectExpr("id", "CAST(id % 5 AS INT) AS bucket").coalesce(1)
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    for most in (2, 64):
        with files_open_together(spark, most):
            staged.write.partitionBy("bucket").parquet(str(tmp_path / f"{most}"))
        assert sorted(r["id"] for r in spark.read.parquet(str(tmp_path / f"{most}")).collect()) == [*range(200)]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before


@pytest.mark.parametrize("grouped", [distinct_rows, behavior_issues])
def test_copies_are_grouped_in_tasks_of_moderate_size(spark, capsys, grouped):
    """Rows are dealt out after the scan, before any of them are kept in memory."""
    grouped(behavior_rows(spark)).explain()
    assert "REPARTITION_BY_COL" in capsys.readouterr().out


def test_order_status_keeps_latest_event(spark, tmp_path):
    raw = [(0, "o1", "create", "100"), (1, "o1", "pay", "103"), (2, "o1", "create", "90"),
           (3, "o2", "create", "200"), (4, "o2", "cancel", "200"), (5, "o2", "pay", None)]
    schema = "seq BIGINT, order_id STRING, event_type STRING, event_time STRING"
    table = str(tmp_path / "status")
    merge_order_batch(spark, table, spark.createDataFrame(raw[:2], schema), 0)
    merge_order_batch(spark, table, spark.createDataFrame(raw[2:], schema), 1)
    merge_order_batch(spark, table, spark.createDataFrame(raw[2:], schema), 1)   # retried
    got = {r["order_id"]: (r["status"], r["last_seq"], r["events"])
           for r in read_order_status(spark, table).collect()}
    assert got == {"o1": ("pay", 1, 3), "o2": ("cancel", 4, 2)}


def test_components_match_union_find(spark):
    rng = random.Random(11)
    pairs = [(f"u{rng.randint(0, 60):02d}", f"ip{rng.randint(0, 40)}") for _ in range(120)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_ip = {}
    for user, ip in pairs:
        find(user)
        by_ip.setdefault(ip, []).append(user)
    for users in by_ip.values():
        for u in users[1:]:
            a, b = find(users[0]), find(u)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for u in parent:
        members.setdefault(find(u), []).append(u)
    expected = {u: (min(members[find(u)]), len(members[find(u)])) for u in parent}
    df = spark.createDataFrame(pairs, "node STRING, via STRING")
    got = {r["node"]: (r["component"], r["size"]) for r in connected_components(spark, df).collect()}
    assert got == expected


def test_heavy_hitters_bounds(spark):
    rng = random.Random(5)
    items = [1] * 3000 + [2] * 600 + [3] * 95 + [4] * 70 + [rng.randint(100, 5000) for _ in range(6235)]
    df = spark.createDataFrame([(i,) for i in items], "item_id BIGINT").repartition(4)
    got = {r["item_id"]: r["view_count"] for r in heavy_hitters(df, "item_id", 0.01, counters=600).collect()}
    total = len(items)
    exact = {k: items.count(k) for k in (1, 2, 3, 4)}
    assert {1, 2} <= set(got)          # at least 1% of all rows
    assert 4 not in got                # 0.7%: below the 0.8% floor
    for k, v in got.items():
        assert abs(v - items.count(k)) <= total / 601
    assert exact[1] >= got[1] >= exact[1] - total / 601


def test_distinct_estimate_and_quantiles(spark):
    rows = [(h, u) for h in range(3) for u in range(2000 * (h + 1))] + [(0, 5)] * 100
    df = spark.createDataFrame(rows, "h INT, user_id BIGINT")
    est = {r["h"]: r["visitors"] for r in approx_distinct_per(df, F.col("h"), "user_id", "visitors").collect()}
    for h in range(3):
        assert abs(est[h] - 2000 * (h + 1)) <= 0.05 * 2000 * (h + 1)
    waits = spark.createDataFrame([(float(x),) for x in range(1, 1001)], "w DOUBLE")
    q = quantiles(waits, "w", [0.5, 0.9, 0.99], ["p50", "p90", "p99"], "n").first()
    assert q["n"] == 1000
    assert 490 <= q["p50"] <= 510 and 890 <= q["p90"] <= 910 and 980 <= q["p99"] <= 1000
