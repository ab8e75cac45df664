"""Hand-worked hot-items and URL-traffic cases: window edges, ties, report layout."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.operators.ingest import good_access, good_behavior, parse_access_lines, parse_behavior_lines
from eventide.operators.ranking import leaderboard_report
from eventide.operators.windows import expanded_counts, sliding_counts
from eventide.plans.behavior import item_counts, page_views, rank_items

# 1511658000 is 2017-11-26 01:00:00 UTC. The lines cover a duplicate, a
# substring match (app_pv), wrong case (PV), a tie and a window edge.
BEHAVIOR_LINES = [
    "1,101,7,pv,1511658000",
    "2,101,7,pv,1511658010",
    "2,101,7,pv,1511658010",
    "3,102,7,pv,1511658020",
    "4,102,7,app_pv,1511658030",
    "5,104,8,pv,1511658040",
    "6,103,8,pv,1511658299",
    "7,105,8,PV,1511658299",
    "8,105,8,buy,1511658299",
    "9,104,8,pv,1511658300",
]


def behavior(spark):
    raw = spark.createDataFrame(list(enumerate(BEHAVIOR_LINES)), "line_no BIGINT, value STRING")
    return good_behavior(parse_behavior_lines(raw)).drop("line_no")


def test_counts_windows_and_ranks(spark):
    counts = item_counts(behavior(spark))
    assert counts.count() == 49
    assert counts.select("window_end_ms").distinct().count() == 13
    assert counts.agg(F.sum("view_count")).first()[0] == 12 * 8
    ranked = {(r["window_end_ms"], r["rank"]): (r["item_id"], r["view_count"])
              for r in rank_items(counts).collect()}
    assert len(ranked) == 37
    first = 1511658300000
    assert [ranked[(first, k)] for k in (1, 2, 3)] == [(101, 3), (102, 2), (103, 1)]
    for end in range(first + 300000, first + 12 * 300000, 300000):
        assert [ranked[(end, k)] for k in (1, 2, 3)] == [(101, 3), (102, 2), (104, 2)]
    last = first + 12 * 300000
    assert ranked[(last, 1)] == (104, 1) and (last, 2) not in ranked


def test_pane_counts_equal_expanded_counts(spark):
    rows = behavior(spark).where(F.col("behavior").contains("pv"))
    panes = sliding_counts(rows, ["item_id"], size="60 minutes", slide="5 minutes")
    expanded = expanded_counts(rows, ["item_id"], "event_time", "60 minutes", "5 minutes", "view_count")
    assert sorted(panes.collect()) == sorted(expanded.collect())


def test_report_layout(spark):
    ranked = rank_items(item_counts(behavior(spark)))
    report = leaderboard_report(ranked, "item_id").where("window_end_ms = 1511658300000").first()["report"]
    rule = "=" * 34
    expected = (rule + "时间: 2017-11-26 01:05:00.0\n"
                "No1101  浏览量=3\nNo2102  浏览量=2\nNo3103  浏览量=1\n" + rule)
    assert report == expected


def test_url_traffic_fixture(spark):
    values = [
        "192.0.2.1 - u1 17/05/2015:10:05:03 +0000 GET /index.html",
        "192.0.2.2 - - 17/05/2015:10:05:05 +0000 GET /index.html",
        "192.0.2.3 - - 17/05/2015:10:05:04 +0800 POST /login",
        "192.0.2.1 - u1 17/05/2015:10:05:06 +0000 GET /index.html?x=1 HTTP/1.1 200",
    ]
    raw = spark.createDataFrame(list(enumerate(values)), "line_no BIGINT, value STRING")
    reqs = good_access(parse_access_lines(raw))
    counts = sliding_counts(reqs, ["url"], size="10 minutes", slide="5 seconds")
    assert counts.count() == 361
    assert counts.agg(F.sum("view_count")).first()[0] == 480
    twos = counts.where("url = '/index.html' AND view_count = 2").count()
    assert twos == 119


def test_page_view_filter_reaches_the_parquet_scan(spark, tmp_path, capsys):
    path = str(tmp_path / "behavior")
    rows = [(1, 101, 7, "pv", 1), (2, 101, 7, "app_pv", 2), (3, 102, 7, "PV", 3),
            (4, 102, 7, None, 4), (5, 103, 8, "buy", 5)]
    spark.createDataFrame(rows, "user_id BIGINT, item_id BIGINT, category_id BIGINT, "
                                "behavior STRING, ts BIGINT").write.parquet(path)
    views = page_views(spark.read.parquet(path))
    views.explain()
    plan = capsys.readouterr().out
    assert "StringContains(behavior,pv)" in plan
    assert sorted(r["user_id"] for r in views.collect()) == [1, 2]
