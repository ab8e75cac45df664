"""Per-user activity: sessions and view-to-buy conversions.

Both need each user's events in time order. Most users have few: their rows are
moved once, to one task per user (or user and item), and ordered there. Sorting
one user's raw rows in a single task fails when a bot owns a large share of the
feed, so users with more rows than an average task are treated apart:

* their rows are first combined map-side into one row per (user, second) - or
  (user, item, second) - with their counts;
* the ordered scans then run per user *and* time bucket (a day for
  sessions, an hour for conversions), with a small per-(user, bucket) table
  carrying the previous time, the running session start or the next buy
  across bucket edges.

A sort therefore never holds more than one bucket of a busy user's seconds,
however active the user is and however long the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.columns import is_page_view, page_view_filter_condition
from eventide.operators.ordered import before_in_sequence, first_later, prior_max


def busy_users(rows: DataFrame) -> DataFrame:
    """``user_id`` of users with more rows than the average task of a shuffle.

    There are fewer of them than tasks, however large the feed is.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("total"))
    return counts.join(F.broadcast(total), F.col("n") * tasks > F.col("total")).select("user_id")


def user_sessions(behavior: DataFrame, gap_seconds: int = 1800,
                  bucket_seconds: int = 86_400) -> DataFrame:
    """Sessions per user, split where the gap from the previous event is >= gap.

    Returns user_id, session_start, session_end, events, page_views, items.
    """
    timed = behavior.where("user_id IS NOT NULL AND event_time IS NOT NULL")
    busy = F.broadcast(busy_users(timed))
    return (sessions_in_one_scan(timed.join(busy, "user_id", "left_anti"), gap_seconds)
            .unionByName(sessions_by_bucket(timed.join(busy, "user_id", "left_semi"), gap_seconds, bucket_seconds)))


def sessions_in_one_scan(behavior: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessions of users whose rows fit one task: they are moved once, by user.

    A session's counts are running counts at its last row, less those at the last row of the
    session before it, so that nothing but the sorted rows is held in memory.
    """
    gap = F.lit(max(gap_seconds * 1_000_000, 1))  # rows of equal time stay together
    rows = behavior.select("user_id", "item_id", F.unix_micros("event_time").alias("t"),
                           is_page_view(F.col("behavior")).alias("view")).repartition("user_id")
    rows = before_in_sequence(rows, ["user_id", "item_id"], "t", "t", {}, previous="item_before", bucket_seconds=None)
    rows = prior_max(rows, ["user_id"], "t", "t", "before", chunk_size=None)
    opens = F.when(F.col("before").isNull() | (F.col("t") - F.col("before") >= gap), F.col("t"))
    rows = prior_max(rows.withColumn("opens", opens), ["user_id"], "t", "opens", "opened_before", chunk_size=None)
    start = F.coalesce("opens", "opened_before")
    new_item = F.col("item_id").isNotNull() & (F.col("item_before").isNull() | (F.col("item_before") < start))
    in_order = Window.partitionBy("user_id").orderBy("t")
    counts = {"events": F.lit(True), "page_views": F.col("view"), "items": new_item}
    running = rows.select("user_id", "t", start.alias("start"), F.lead("t").over(in_order).alias("next"),
                          *[F.count_if(flag).over(in_order).alias(name) for name, flag in counts.items()])
    ends = running.where(F.col("next").isNull() | (F.col("next") - F.col("t") >= gap))
    return ends.select("user_id", F.timestamp_micros("start").alias("session_start"),
                       F.timestamp_micros("t").alias("session_end"),
                       *[(F.col(name) - F.lag(name, 1, 0).over(in_order)).alias(name) for name in counts])


def sessions_by_bucket(behavior: DataFrame, gap_seconds: int, bucket_seconds: int) -> DataFrame:
    """Sessions of users with any number of rows, ordered per user and time bucket."""
    pv = is_page_view(F.col("behavior"))
    per_second = (behavior.groupBy("user_id", "event_time")
                  .agg(F.count(F.lit(1)).alias("events"), F.count_if(pv).alias("page_views")))
    with_prev = before_in_sequence(per_second, "user_id", "event_time", "event_time", {},
                                   previous="prev_time", bucket_seconds=bucket_seconds)
    t = F.unix_micros(F.col("event_time"))
    gap = t - F.unix_micros(F.col("prev_time"))
    opens = F.when(F.col("prev_time").isNull() | (gap >= F.lit(gap_seconds * 1_000_000)), t)
    marked = with_prev.select("user_id", "event_time", "events", "page_views",
                              t.alias("t"), opens.alias("opens"))
    # A row's session starts at the latest opening at or before it.
    carried = prior_max(marked, ["user_id"], "t", "opens", "opened_before",
                        chunk_size=bucket_seconds * 1_000_000)
    session_of = carried.select(
        "user_id", "event_time", "events", "page_views",
        F.timestamp_micros(F.coalesce(F.col("opens"), F.col("opened_before"))).alias("session_start"))
    sessions = (session_of.groupBy("user_id", "session_start")
                .agg(F.max("event_time").alias("session_end"),
                     F.sum("events").alias("events"),
                     F.sum("page_views").alias("page_views")))
    # Distinct items per session: tag each (user, second, item) with its session.
    user_items = behavior.select("user_id", "event_time", "item_id").distinct()
    items = (user_items.join(session_of.select("user_id", "event_time", "session_start"),
                             ["user_id", "event_time"])
             .groupBy("user_id", "session_start")
             .agg(F.count_distinct("item_id").alias("items")))
    return (sessions.join(items, ["user_id", "session_start"], "left")
            .select("user_id", "session_start", "session_end",
                    F.col("events").cast("bigint"), F.col("page_views").cast("bigint"),
                    F.coalesce(F.col("items"), F.lit(0)).cast("bigint").alias("items")))


def view_to_buy_conversions(behavior: DataFrame, within_seconds: int = 3600,
                            bucket_seconds: int = 3600) -> DataFrame:
    """Per (user, item): page views, and those followed by a buy within the limit.

    A page view at t converts when a ``buy`` of the same user and item lies in
    ``[t, t + limit)``. Buys at the same second as the view count.
    """
    keep = page_view_filter_condition(F.col("behavior")) | (F.col("behavior") == F.lit("buy"))
    rows = behavior.where(keep).select("user_id", "item_id", "event_time", "behavior")
    busy = F.broadcast(busy_users(rows))
    keyed = F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
    apart = rows.where(keyed).join(busy, "user_id", "left_semi").unionByName(rows.where(~keyed))
    return (conversions_in_one_scan(rows.where(keyed).join(busy, "user_id", "left_anti"), within_seconds)
            .unionByName(conversions_by_bucket(apart, within_seconds, bucket_seconds)))


def conversions_in_one_scan(rows: DataFrame, within_seconds: int) -> DataFrame:
    """Conversions of users whose rows fit one task: they are moved once, by user and item."""
    bought = rows.select("user_id", "item_id", "event_time", (F.col("behavior") == F.lit("buy")).alias("buy"))
    # At the same second, a buy comes after the views.
    later = first_later(bought, ["user_id", "item_id"], "event_time", "buy", F.col("buy"), "next_buy", bucket_seconds=None)
    waited = F.unix_micros("next_buy") - F.unix_micros("event_time")
    return (later.where(~F.col("buy")).groupBy("user_id", "item_id")
            .agg(F.count(F.lit(1)).alias("views"),
                 F.count_if(waited < F.lit(within_seconds * 1_000_000)).alias("converted")))


def conversions_by_bucket(rows: DataFrame, within_seconds: int, bucket_seconds: int) -> DataFrame:
    """Conversions of users with any number of rows, ordered per user, item and time bucket."""
    pv = is_page_view(F.col("behavior"))
    buy = F.coalesce(F.col("behavior") == F.lit("buy"), F.lit(False))
    per_second = (rows
                  .groupBy("user_id", "item_id", "event_time")
                  .agg(F.count_if(pv).alias("views"), F.max(buy).alias("has_buy")))
    later = first_later(per_second, ["user_id", "item_id"], "event_time", "event_time",
                        F.col("has_buy"), "later_buy", bucket_seconds)
    next_buy = F.when(F.col("has_buy"), F.col("event_time")).otherwise(F.col("later_buy"))
    deadline = F.timestamp_micros(F.unix_micros(F.col("event_time")) + F.lit(within_seconds * 1_000_000))
    converted = F.when(next_buy < deadline, F.col("views")).otherwise(F.lit(0))
    return (later.where(F.col("views") > 0).groupBy("user_id", "item_id")
            .agg(F.sum("views").cast("bigint").alias("views"),
                 F.sum(converted).cast("bigint").alias("converted")))
