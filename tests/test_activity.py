"""Sessions and view-to-buy conversions against brute force, across bucket edges."""

from __future__ import annotations

import datetime as dt
import random

from eventide.operators.activity import (
    busy_users,
    conversions_by_bucket,
    conversions_in_one_scan,
    sessions_by_bucket,
    sessions_in_one_scan,
    user_sessions,
    view_to_buy_conversions,
)
from eventide.operators.windows import sliding_counts, sliding_visitors
from eventide.sources.tables import BEHAVIOR_LOG_SCHEMA

BASE = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def feed(spark, seed=5):
    rng = random.Random(seed)
    rows = []
    # a busy user over an hour, two ordinary users, one user with a single event
    for user, n, span in ((1, 400, 3600), (2, 30, 3600), (3, 8, 600), (4, 1, 10)):
        for _ in range(n):
            second = rng.randint(0, span)
            behavior = rng.choice(["pv", "pv", "buy", "cart", "app_pv", None])
            rows.append((user, rng.randint(1, 4), 1, behavior, BASE + dt.timedelta(seconds=second)))
    rows.append(rows[0])                      # a repeated row
    rows.append((1, 9, 1, "pv", rows[0][4]))  # another item in the same second
    return rows, spark.createDataFrame(rows, BEHAVIOR_LOG_SCHEMA)


def brute_sessions(rows, gap):
    out = []
    for user in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == user), key=lambda r: r[4])
        current = []
        for r in mine:
            if current and (r[4] - current[-1][4]).total_seconds() >= gap:
                out.append(current)
                current = []
            current.append(r)
        out.append(current)
    return sorted((s[0][0], s[0][4], s[-1][4], len(s), sum(1 for r in s if r[3] and "pv" in r[3]),
                   len({r[1] for r in s})) for s in out)


def test_sessions_match_brute_force_with_small_buckets(spark):
    rows, df = feed(spark)
    got = sorted((r["user_id"], r["session_start"].astimezone(dt.timezone.utc),
                  r["session_end"].astimezone(dt.timezone.utc), r["events"], r["page_views"], r["items"])
                 for r in user_sessions(df, gap_seconds=45, bucket_seconds=60).collect())
    assert got == brute_sessions(rows, 45)


def test_conversions_match_brute_force_with_small_buckets(spark):
    rows, df = feed(spark)
    got = sorted(tuple(r) for r in view_to_buy_conversions(df, within_seconds=300, bucket_seconds=60).collect())
    expected = []
    for user, item in {(r[0], r[1]) for r in rows if r[3] and "pv" in r[3]}:
        mine = [r for r in rows if (r[0], r[1]) == (user, item)]
        buys = [r[4] for r in mine if r[3] == "buy"]
        views = [r[4] for r in mine if r[3] and "pv" in r[3]]
        converted = sum(1 for t in views if any(t <= b < t + dt.timedelta(seconds=300) for b in buys))
        expected.append((user, item, len(views), converted))
    assert got == sorted(expected)


def test_one_scan_and_buckets_find_the_same_sessions(spark):
    """Also for rows that come twice or have no item; rows without a user or time are in no session."""
    rows, _ = feed(spark)
    rows += rows[:20] + [(u, None, 1, "pv", BASE + dt.timedelta(seconds=s)) for u, s in ((2, 5), (2, 5), (5, 7))]
    df = spark.createDataFrame(rows, BEHAVIOR_LOG_SCHEMA)
    found = sorted(map(tuple, sessions_in_one_scan(df, 45).collect()))
    assert found == sorted(map(tuple, sessions_by_bucket(df, 45, 60).collect()))
    odd = spark.createDataFrame([(2, 1, 1, "pv", None), (None, 1, 1, "pv", BASE)], BEHAVIOR_LOG_SCHEMA)
    assert found == sorted(map(tuple, user_sessions(df.unionByName(odd), gap_seconds=45, bucket_seconds=60).collect()))


def test_sessions_move_rows_once(spark, capsys):
    sessions_in_one_scan(feed(spark)[1], 45).explain()
    assert capsys.readouterr().out.count("Exchange ") == 1


def test_only_users_with_more_than_a_task_of_rows_are_busy(spark):
    assert [r["user_id"] for r in busy_users(feed(spark)[1]).collect()] == [1]


def test_one_scan_and_buckets_find_the_same_conversions(spark):
    """Also for rows that come twice or have no time; views without an item are counted together."""
    rows, _ = feed(spark)
    rows += rows[:20] + [(2, 1, 1, "pv", None), (2, 1, 1, "buy", None)]
    df = spark.createDataFrame(rows, BEHAVIOR_LOG_SCHEMA).where("behavior LIKE '%pv%' OR behavior = 'buy'")
    found = sorted(map(tuple, conversions_in_one_scan(df, 300).collect()))
    assert found == sorted(map(tuple, conversions_by_bucket(df, 300, 60).collect()))
    odd = spark.createDataFrame([(7, None, 1, "pv", BASE), (7, None, 1, "pv", BASE)], BEHAVIOR_LOG_SCHEMA)
    both = view_to_buy_conversions(df.unionByName(odd), within_seconds=300, bucket_seconds=60)
    assert sorted(map(tuple, both.collect())) == found + [(7, None, 2, 0)]


def test_conversions_move_rows_once(spark, capsys):
    conversions_in_one_scan(feed(spark)[1], 300).explain()
    assert capsys.readouterr().out.count("Exchange ") == 1


def test_visitors_count_once_in_overlapping_windows(spark):
    rng = random.Random(8)
    panes = {(rng.randint(1, 6), rng.choice([-90, 0, 500]) + rng.randint(0, 40)): rng.randint(1, 5) for _ in range(60)}
    rows = spark.createDataFrame([(*key, n) for key, n in panes.items()], "user_id BIGINT, pane BIGINT, n BIGINT")
    expected = {}
    for (user, pane), n in panes.items():
        for end in range(pane + 1, pane + 13):
            users, views = expected.get(end * 300_000, (set(), 0))
            expected[end * 300_000] = (users | {user}, views + n)
    counted = sliding_visitors(rows, "user_id", 300, 12)
    assert {r[0]: (r[1], r[2]) for r in counted.collect()} == {end: (len(u), n) for end, (u, n) in expected.items()}


def test_panes_are_spread_over_windows_in_tasks_that_stay_apart(spark, capsys):
    sliding_counts(feed(spark)[1], ["item_id"]).explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out  # tasks that are not merged by size
