"""Jobs over the typed behavior table (``behavior_log``).

Each job takes the session and the folder holding the landing tables and
returns a DataFrame; nothing is collected to the driver. Page views follow
the feed's historical rule: behavior contains ``pv``, case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.columns import floor_div, hour_start, page_view_filter_condition, utc_date
from eventide.operators import activity, sketches
from eventide.operators.quality import behavior_issues, distinct_rows
from eventide.operators.ranking import leaderboard_report, top_n, top_n_global
from eventide.operators.windows import pane_of, sliding_counts, sliding_visitors
from eventide.sources.tables import BEHAVIOR_LOG, SALE_LOG, read_table

WINDOW_SIZE = "60 minutes"
WINDOW_SLIDE = "5 minutes"
TOP_N = 3


def behavior_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, BEHAVIOR_LOG)


def page_views(behavior: DataFrame) -> DataFrame:
    """Rows whose behavior contains ``pv`` (case-sensitive, untrimmed)."""
    return behavior.where(page_view_filter_condition(F.col("behavior")))


def item_counts(behavior: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Page views per item and sliding window."""
    return sliding_counts(page_views(behavior).select("item_id", "event_time"),
                          ["item_id"], size=size, slide=slide)


def rank_items(counts: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top n items per window: count descending, then item id ascending."""
    ranked = top_n(counts, ["window_end_ms"], [F.desc("view_count"), F.asc("item_id")], n)
    return ranked.select("window_end_ms", "item_id", "view_count", "rank")


# --- registered jobs -------------------------------------------------------

def page_view_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Behavior rows that are page views, all columns unchanged."""
    return page_views(behavior_log(spark, base_dir))


def item_view_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views per item in each 60-minute window sliding every 5 minutes."""
    return item_counts(behavior_log(spark, base_dir))


def item_view_counts_dense(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same counts over the feed of a flash sale, where every item has many views in each pane."""
    return item_counts(read_table(spark, base_dir, SALE_LOG))


def hot_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 3 items by page views in each sliding hour window."""
    return rank_items(item_counts(behavior_log(spark, base_dir)))


def hot_items_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One leaderboard text block per window, in the console report layout."""
    return leaderboard_report(hot_items(spark, base_dir), "item_id")


def hot_items_entries(spark: SparkSession, base_dir: str, slide_ms: int = 300_000) -> DataFrame:
    """Top-3 items that were not in the top 3 of the window one slide earlier."""
    ranked = hot_items(spark, base_dir)
    previous = ranked.select(
        (F.col("window_end_ms") + F.lit(slide_ms)).alias("window_end_ms"), "item_id")
    return (ranked.join(previous, ["window_end_ms", "item_id"], "left_anti")
            .select("window_end_ms", "item_id", "rank", "view_count"))


def category_view_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views per category (null is its own group) and sliding window."""
    views = page_views(behavior_log(spark, base_dir)).select("category_id", "event_time")
    return sliding_counts(views, ["category_id"], size=WINDOW_SIZE, slide=WINDOW_SLIDE)


def hot_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 3 categories per sliding hour window; null categories left out."""
    counts = category_view_counts(spark, base_dir).where(F.col("category_id").isNotNull())
    ranked = top_n(counts, ["window_end_ms"], [F.desc("view_count"), F.asc("category_id")], TOP_N)
    return ranked.select("window_end_ms", "category_id", "view_count", "rank")


def hot_items_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 3 items within each category and sliding hour window."""
    views = (page_views(behavior_log(spark, base_dir))
             .where(F.col("category_id").isNotNull())
             .select("category_id", "item_id", "event_time"))
    counts = sliding_counts(views, ["category_id", "item_id"], size=WINDOW_SIZE, slide=WINDOW_SLIDE)
    ranked = top_n(counts, ["category_id", "window_end_ms"],
                   [F.desc("view_count"), F.asc("item_id")], TOP_N)
    return ranked.select("category_id", "window_end_ms", "item_id", "view_count", "rank")


def top_items_overall(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The n items with the most page views over the whole table."""
    counts = (page_views(behavior_log(spark, base_dir))
              .groupBy("item_id").agg(F.count(F.lit(1)).alias("view_count")))
    ranked = top_n_global(counts, [F.desc("view_count"), F.asc("item_id")], n)
    return ranked.select("rank", "item_id", "view_count")


def hourly_item_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views per item per UTC hour."""
    views = page_views(behavior_log(spark, base_dir))
    return (views.groupBy("item_id", hour_start(F.col("event_time")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("view_count")))


def behavior_mix_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per UTC hour and raw behavior value (null is a value of its own)."""
    rows = behavior_log(spark, base_dir)
    return (rows.groupBy(hour_start(F.col("event_time")).alias("hour_start"), "behavior")
            .agg(F.count(F.lit(1)).alias("events")))


def item_unique_viewers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct viewers and page views per item per UTC day, exact.

    Counted in two aggregations (item, day, user) then (item, day), so no task
    holds a set of users and a hot item is combined map-side.
    """
    views = page_views(behavior_log(spark, base_dir))
    per_user = (views.groupBy("item_id", utc_date(F.col("event_time")).alias("event_date"), "user_id")
                .agg(F.count(F.lit(1)).alias("n")))
    return (per_user.groupBy("item_id", "event_date")
            .agg(F.count(F.lit(1)).alias("viewers"), F.sum("n").cast("bigint").alias("views")))


def unique_visitors_per_window(spark: SparkSession, base_dir: str,
                               slide_seconds: int = 300, panes_per_window: int = 12) -> DataFrame:
    """Distinct users and page views per sliding hour window, exact.

    Views are combined per (user, 5-minute pane); windows are counted from where
    users enter and leave them.
    """
    views = page_views(behavior_log(spark, base_dir))
    per_pane = (views.groupBy("user_id", pane_of(F.col("event_time"), slide_seconds).alias("pane"))
                .agg(F.count(F.lit(1)).alias("n")))
    return sliding_visitors(per_pane, "user_id", slide_seconds, panes_per_window).withColumnRenamed("rows", "page_views")


def unique_visitors_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct page-viewing users per UTC hour (HLL sketches)."""
    views = page_views(behavior_log(spark, base_dir))
    return sketches.approx_distinct_per(views, hour_start(F.col("event_time")).alias("hour_start"),
                                        "user_id", "visitors")


def item_heavy_hitters_approx(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Items with at least ``share`` of all page views, from bounded summaries."""
    return sketches.heavy_hitters(page_views(behavior_log(spark, base_dir)), "item_id", share)


def behavior_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data-quality issue counts of the behavior table."""
    return behavior_issues(behavior_log(spark, base_dir))


def distinct_behavior_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """One copy of each set of rows equal in every column."""
    return distinct_rows(behavior_log(spark, base_dir))


def user_sessions(spark: SparkSession, base_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Per-user sessions split by 30 minutes of inactivity, with counts."""
    return activity.user_sessions(behavior_log(spark, base_dir), gap_seconds)


def view_to_buy_conversions(spark: SparkSession, base_dir: str, within_seconds: int = 3600) -> DataFrame:
    """Per user and item: page views, and those followed by a buy within an hour."""
    return activity.view_to_buy_conversions(behavior_log(spark, base_dir), within_seconds)


def item_view_forecast(spark: SparkSession, base_dir: str, popular: int = 100,
                       season_hours: int = 24) -> DataFrame:
    """Next-hour page-view forecast for the most viewed items.

    All forecasts are for one hour, the one after the feed's latest. Per item,
    hourly views (absent hours count 0) feed a blend of the last hour, the mean
    of the last 3 hours and the same hour a day earlier. Popular items are the
    ``popular`` items with the most page views.
    """
    views = page_views(behavior_log(spark, base_dir))
    hourly = (views.groupBy("item_id", floor_div(F.unix_seconds(F.col("event_time")), 3600).alias("hour"))
              .agg(F.count(F.lit(1)).alias("views")))
    totals = hourly.groupBy("item_id").agg(F.sum("views").alias("total"))
    chosen = top_n_global(totals, [F.desc("total"), F.asc("item_id")], popular).select("item_id")
    target = latest_hour(hourly).select((F.col("hour") + 1).alias("target_hour"))
    ago = F.col("target_hour") - F.col("hour")
    recent = hourly.join(F.broadcast(target), ago.between(1, max(3, season_hours)))
    feats = F.broadcast(chosen).join(recent, "item_id", "left").groupBy("item_id").agg(
        F.sum(F.when(ago == 1, F.col("views")).otherwise(0)).alias("lag1"),
        F.sum(F.when(ago <= 3, F.col("views")).otherwise(0)).alias("last3"),
        F.sum(F.when(ago == season_hours, F.col("views")).otherwise(0)).alias("season"))
    forecast = (F.lit(0.5) * F.col("lag1") + F.lit(0.3) * F.col("last3") / F.lit(3.0)
                + F.lit(0.2) * F.col("season"))
    return feats.join(F.broadcast(target)).select(
        "item_id", F.timestamp_seconds(F.col("target_hour") * 3600).alias("hour_start"),
        F.col("lag1").cast("bigint").alias("last_hour_views"), forecast.cast("double").alias("forecast_views"))


def latest_hour(hourly: DataFrame, least: float = 0.05) -> DataFrame:
    """The latest ``hour`` that the feed has reached, as one row.

    A few events with times in the future don't count: an hour needs ``least`` of
    the views that the hour of a typical view has.
    """
    hours = hourly.groupBy("hour").agg(F.sum("views").alias("views"))  # one row per hour
    typical = hours.agg(F.percentile("views", F.lit(0.5), F.col("views")).alias("typical"))
    return hours.join(F.broadcast(typical), F.col("views") >= F.col("typical") * least).agg(F.max("hour").alias("hour")) \
        .where("hour IS NOT NULL")


# --- result SQL (DuckDB, tables registered as views under their names) -----

PAGE_VIEWS_SQL = "SELECT * FROM behavior_log WHERE contains(behavior, 'pv')"

ITEM_VIEW_COUNTS_SQL = """
SELECT item_id, (epoch_us(event_time) // 300000000 + i) * 300000 AS window_end_ms,
       count(*) AS view_count
FROM behavior_log, range(1, 13) t(i)
WHERE contains(behavior, 'pv')
GROUP BY ALL
"""

ITEM_VIEW_COUNTS_DENSE_SQL = ITEM_VIEW_COUNTS_SQL.replace("behavior_log", "sale_log")

HOT_ITEMS_SQL = f"""
SELECT window_end_ms, item_id, view_count,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY view_count DESC, item_id) AS rank
FROM ({ITEM_VIEW_COUNTS_SQL}) c
QUALIFY rank <= 3
"""

HOT_ITEMS_REPORT_SQL = f"""
SELECT window_end_ms,
       repeat('=', 34) || '时间: ' || strftime(make_timestamp(window_end_ms * 1000), '%Y-%m-%d %H:%M:%S')
       || '.0' || chr(10)
       || string_agg('No' || rank || item_id || '  浏览量=' || view_count || chr(10), '' ORDER BY rank)
       || repeat('=', 34) AS report
FROM ({HOT_ITEMS_SQL}) h
GROUP BY window_end_ms
"""

HOT_ITEMS_ENTRIES_SQL = f"""
WITH h AS ({HOT_ITEMS_SQL})
SELECT h.window_end_ms, h.item_id, h.rank, h.view_count FROM h
WHERE NOT EXISTS (SELECT 1 FROM h p WHERE p.window_end_ms = h.window_end_ms - 300000
                  AND p.item_id = h.item_id)
"""

CATEGORY_VIEW_COUNTS_SQL = """
SELECT category_id, (epoch_us(event_time) // 300000000 + i) * 300000 AS window_end_ms,
       count(*) AS view_count
FROM behavior_log, range(1, 13) t(i)
WHERE contains(behavior, 'pv')
GROUP BY ALL
"""

HOT_CATEGORIES_SQL = f"""
SELECT window_end_ms, category_id, view_count,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY view_count DESC, category_id) AS rank
FROM ({CATEGORY_VIEW_COUNTS_SQL}) c WHERE category_id IS NOT NULL
QUALIFY rank <= 3
"""

HOT_ITEMS_PER_CATEGORY_SQL = """
WITH c AS (
  SELECT category_id, item_id, (epoch_us(event_time) // 300000000 + i) * 300000 AS window_end_ms,
         count(*) AS view_count
  FROM behavior_log, range(1, 13) t(i)
  WHERE contains(behavior, 'pv') AND category_id IS NOT NULL
  GROUP BY ALL)
SELECT category_id, window_end_ms, item_id, view_count,
       row_number() OVER (PARTITION BY category_id, window_end_ms ORDER BY view_count DESC, item_id) AS rank
FROM c QUALIFY rank <= 3
"""

TOP_ITEMS_OVERALL_SQL = """
SELECT row_number() OVER (ORDER BY view_count DESC, item_id) AS rank, item_id, view_count
FROM (SELECT item_id, count(*) AS view_count FROM behavior_log
      WHERE contains(behavior, 'pv') GROUP BY item_id)
QUALIFY rank <= 10
"""

HOURLY_ITEM_VIEWS_SQL = """
SELECT item_id, make_timestamp(epoch_us(event_time) // 3600000000 * 3600000000) AS hour_start,
       count(*) AS view_count
FROM behavior_log WHERE contains(behavior, 'pv') GROUP BY ALL
"""

BEHAVIOR_MIX_HOURLY_SQL = """
SELECT make_timestamp(epoch_us(event_time) // 3600000000 * 3600000000) AS hour_start, behavior,
       count(*) AS events
FROM behavior_log GROUP BY ALL
"""

ITEM_UNIQUE_VIEWERS_SQL = """
SELECT item_id, CAST(make_timestamp(epoch_us(event_time) // 86400000000 * 86400000000) AS DATE) AS event_date,
       count(DISTINCT user_id) AS viewers, count(*) AS views
FROM behavior_log WHERE contains(behavior, 'pv') GROUP BY ALL
"""

UNIQUE_VISITORS_PER_WINDOW_SQL = """
SELECT (epoch_us(event_time) // 300000000 + i) * 300000 AS window_end_ms,
       count(DISTINCT user_id) AS visitors, count(*) AS page_views
FROM behavior_log, range(1, 13) t(i)
WHERE contains(behavior, 'pv') GROUP BY ALL
"""

BEHAVIOR_VALIDATION_SQL = """
SELECT 'null_category' AS issue, count(*) FILTER (WHERE category_id IS NULL) AS rows FROM behavior_log
UNION ALL
SELECT 'null_behavior', count(*) FILTER (WHERE behavior IS NULL) FROM behavior_log
UNION ALL
SELECT 'off_form_behavior',
       count(*) FILTER (WHERE behavior IS NOT NULL AND behavior NOT IN ('pv', 'cart', 'fav', 'buy'))
FROM behavior_log
UNION ALL
SELECT 'repeated_row', (SELECT count(*) FROM behavior_log)
       - (SELECT count(*) FROM (SELECT DISTINCT * FROM behavior_log))
"""

DISTINCT_BEHAVIOR_EVENTS_SQL = "SELECT DISTINCT * FROM behavior_log"

USER_SESSIONS_SQL = """
WITH o AS (
  SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS prev FROM behavior_log),
s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(event_time) - epoch_us(prev) >= 1800000000
                     THEN 1 ELSE 0 END)
             OVER (PARTITION BY user_id ORDER BY event_time
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM o)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS events, count(*) FILTER (WHERE contains(behavior, 'pv')) AS page_views,
       count(DISTINCT item_id) AS items
FROM s GROUP BY user_id, sid
"""

VIEW_TO_BUY_CONVERSIONS_SQL = """
WITH v AS (SELECT user_id, item_id, event_time FROM behavior_log WHERE contains(behavior, 'pv')),
b AS (SELECT DISTINCT user_id, item_id, event_time FROM behavior_log WHERE behavior = 'buy')
SELECT user_id, item_id, count(*) AS views,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM b WHERE b.user_id = v.user_id AND b.item_id = v.item_id
           AND b.event_time >= v.event_time
           AND b.event_time < v.event_time + INTERVAL 1 HOUR)) AS converted
FROM v GROUP BY user_id, item_id
"""
