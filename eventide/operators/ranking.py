"""Top-N per group and the console leaderboard report.

Ranking uses ``row_number`` over a window partitioned by the group: ties never
share a rank and break on the listed keys. Spark plans a partial
``WindowGroupLimit`` before the shuffle, so each task forwards at most N rows
per group and a group with millions of candidates does not move them all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default layout of the leaderboard report: a rule of 34 '=' characters, the
# label before the window end ("time") and the label before each count ("views").
REPORT_RULE = "=" * 34
REPORT_TIME_LABEL = "时间: "
REPORT_COUNT_LABEL = "浏览量="


def top_n(df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], n: int,
          rank_name: str = "rank") -> DataFrame:
    """Keep rows ranked 1..n within each group, ranks as BIGINT."""
    w = Window.partitionBy(*group_by).orderBy(*order_by)
    ranked = df.withColumn(rank_name, F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col(rank_name) <= n)


def top_n_global(df: DataFrame, order_by: Sequence[Column], n: int,
                 rank_name: str = "rank") -> DataFrame:
    """Overall top n: a map-side ``limit`` then one small final ranking.

    ``orderBy(...).limit(n)`` is planned as TakeOrderedAndProject, which keeps
    n rows per task, so only n rows per task reach the single final task.
    """
    head = df.orderBy(*order_by).limit(n)
    w = Window.orderBy(*order_by)
    return head.withColumn(rank_name, F.row_number().over(w).cast("bigint"))


def utc_text(epoch_millis: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of an epoch-ms instant in UTC, any session zone."""
    seconds = F.floor(epoch_millis / F.lit(1000))
    day = F.floor(seconds / F.lit(86400))
    of_day = seconds - day * F.lit(86400)
    date_text = F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd")
    clock = F.format_string("%02d:%02d:%02d", (of_day / 3600).cast("int"),
                            ((of_day % 3600) / 60).cast("int"), (of_day % 60).cast("int"))
    return F.concat_ws(" ", date_text, clock)


def leaderboard_report(ranked: DataFrame, key: str, count_col: str = "view_count",
                       rule: str = REPORT_RULE, time_label: str = REPORT_TIME_LABEL,
                       count_label: str = REPORT_COUNT_LABEL) -> DataFrame:
    """One text block per window from already-ranked rows.

    The block is the rule, the time label and the window end, a newline,
    then per rank ``No<rank><key>  <count_label><count>`` and a newline, then
    the rule again. Each window holds at most N ranked rows, so collecting
    them per window is bounded.
    """
    def line(e: Column) -> Column:
        return F.concat(F.lit("No"), e["rank"].cast("string"), e[key].cast("string"),
                        F.lit("  " + count_label), e[count_col].cast("string"), F.lit("\n"))

    entries = F.sort_array(F.collect_list(F.struct("rank", key, count_col)))
    grouped = ranked.groupBy("window_end_ms").agg(entries.alias("entries"))
    head = F.concat(F.lit(rule + time_label), utc_text(F.col("window_end_ms")), F.lit(".0\n"))
    body = F.array_join(F.transform(F.col("entries"), line), "")
    return grouped.select("window_end_ms", F.concat(head, body, F.lit(rule)).alias("report"))
