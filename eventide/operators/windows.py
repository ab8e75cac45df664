"""Event-time window counts.

Sliding windows are epoch-aligned ``[start, end)`` intervals; each row lands in
``size / slide`` of them (12 for an hour sliding by 5 minutes, 120 for 10
minutes sliding by 5 seconds). Expanding every row into all its windows
costs that factor in work and shuffle before anything is combined.

When the size is a whole number of slides, counts are built from panes
instead (Li et al., "No pane, no gain", SIGMOD Record 2005):

1. rows are counted per key and pane (one slide long), combined map-side,
   so a hot key shrinks to one row per pane before the shuffle;
2. each pane turns into two change points of the running window count: it
   enters the window that ends right after it and leaves ``size / slide``
   windows later;
3. a running sum over each key's change points (ordered by window end)
   gives the count of every window between two change points, and only
   windows with a non-zero count are generated.

Work is proportional to panes plus output rows, not rows times the fan-out.
A key's ordered group holds two rows per non-empty pane, so it is bounded
by the time span covered, however many rows the key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.columns import epoch_ms, floor_div

_UNITS = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}


def duration_seconds(text: str) -> int | None:
    """Whole seconds of a duration such as ``"10 minutes"``; None if not simple."""
    parts = text.strip().split()
    if len(parts) != 2 or not parts[0].isdigit() or parts[1].lower() not in _UNITS:
        return None
    return int(parts[0]) * _UNITS[parts[1].lower()]


def sliding_counts(df: DataFrame, keys: Sequence[str], time_col: str = "event_time",
                   size: str = "60 minutes", slide: str = "5 minutes",
                   count_name: str = "view_count") -> DataFrame:
    """Rows per key and sliding window, with the window end in epoch ms."""
    size_s, slide_s = duration_seconds(size), duration_seconds(slide)
    if not size_s or not slide_s or size_s % slide_s:
        return expanded_counts(df, keys, time_col, size, slide, count_name)
    return pane_counts(df, list(keys), time_col, slide_s, size_s // slide_s, count_name)


def expanded_counts(df: DataFrame, keys: Sequence[str], time_col: str, size: str, slide: str,
                    count_name: str) -> DataFrame:
    """Sliding counts by expanding each row into its windows with ``window()``."""
    counts = (df.groupBy(F.window(time_col, size, slide).alias("window"), *keys)
              .agg(F.count(F.lit(1)).alias(count_name)))
    return counts.select(*keys, epoch_ms(F.col("window.end")).alias("window_end_ms"), count_name)


def pane_of(time: Column, slide_seconds: int) -> Column:
    """Number of the pane, one slide long, that holds an instant."""
    return floor_div(F.unix_micros(time), slide_seconds * 1_000_000)


def pane_counts(df: DataFrame, keys: list[str], time_col: str, slide_seconds: int,
                panes_per_window: int, count_name: str) -> DataFrame:
    """Sliding counts from per-pane counts and running sums of change points."""
    per_pane = df.groupBy(*keys, pane_of(F.col(time_col), slide_seconds).alias("pane")).agg(F.count(F.lit(1)).alias("n"))
    return counts_of_panes(per_pane, keys, slide_seconds, panes_per_window, count_name)


def counts_of_panes(per_pane: DataFrame, keys: list[str], slide_seconds: int, panes_per_window: int,
                    count_name: str, after: int | None = None, until: int | None = None,
                    best: int | None = None) -> DataFrame:
    """Window counts from ``n`` rows per key and ``pane``.

    Windows are numbered by their end, in slides since the epoch; only those later
    than ``after`` and up to ``until`` are returned. With ``best``, keys may be missing
    from a window where at least so many others have higher counts.
    """
    reached = None if best is None else reached_by_best(per_pane, keys, panes_per_window, best)
    # A pane becomes a row for each of its windows in the same task. Spark would merge tasks by
    # their size before that, so their number is given.
    per_pane = per_pane.repartition(int(per_pane.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
    change = F.explode(F.array(
        F.struct((F.col("pane") + 1).alias("idx"), F.col("n").alias("delta")),
        F.struct((F.col("pane") + 1 + panes_per_window).alias("idx"), (-F.col("n")).alias("delta"))))
    points = per_pane.select(*keys, change.alias("c")).select(*keys, "c.idx", "c.delta")
    by_key = Window.partitionBy(*keys).orderBy("idx")
    running = by_key.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    segments = (points
                .select(*keys, "idx", F.sum("delta").over(running).alias("n"),
                        F.lead("idx").over(by_key).alias("next_idx")))
    first = F.col("idx") if after is None else F.greatest("idx", F.lit(after + 1).cast("long"))
    last = F.col("next_idx") - 1 if until is None else F.least(F.col("next_idx") - 1, F.lit(until).cast("long"))
    live = segments.where((F.col("n") > 0) & (last >= first))
    ends = live.select(*keys, "n", F.explode(F.sequence(first, last)).alias("e"))
    if reached is not None:
        ends = ends.join(F.broadcast(reached), "e", "left").where(F.col("n") >= F.coalesce("reached", F.lit(0)))
    return ends.select(*keys, (F.col("e") * F.lit(slide_seconds * 1000)).alias("window_end_ms"),
                       F.col("n").cast("bigint").alias(count_name))


def reached_by_best(per_pane: DataFrame, keys: list[str], panes_per_window: int, best: int) -> DataFrame:
    """``e, reached``: a count that the ``best`` highest keys of window ``e`` all reach.

    Keys are dealt into parts. The highest counts of different parts belong to different
    keys, and a key has at least as many rows in a window as in any pane of it. There is
    one row per window at most, so sorting all counts of a window can be avoided.
    """
    parts = per_pane.groupBy("pane", F.pmod(F.xxhash64(*keys), F.lit(64 * best)).alias("part")).agg(F.max("n").alias("n"))
    reached = parts.groupBy("pane").agg(F.get(F.sort_array(F.collect_list("n"), False), F.lit(best - 1)).alias("reached"))
    ends = F.explode(F.sequence(F.col("pane") + 1, F.col("pane") + panes_per_window)).alias("e")
    return reached.where("reached > 1").select(ends, "reached").groupBy("e").agg(F.max("reached").alias("reached"))


def sliding_visitors(per_pane: DataFrame, who: str, slide_seconds: int, panes_per_window: int) -> DataFrame:
    """Distinct ``who`` and rows per sliding window, from ``n`` rows per ``who`` and ``pane``.

    A pane adds its visitor only to the windows that the visitor's pane before it does
    not reach, so each is counted once in a window and nothing is spread over windows
    before it has shrunk to one row per change point.
    """
    enters, leaves = F.col("pane") + 1, F.col("pane") + 1 + panes_per_window
    reached = F.lag(leaves).over(Window.partitionBy(who).orderBy("pane"))
    change = F.explode(F.array(
        F.struct(enters.alias("idx"), F.lit(0).alias("who"), F.col("n").alias("rows")),
        F.struct(F.greatest(enters, "reached").alias("idx"), F.lit(1).alias("who"), F.lit(0).cast("long").alias("rows")),
        F.struct(leaves.alias("idx"), F.lit(-1).alias("who"), (-F.col("n")).alias("rows"))))
    points = (per_pane.withColumn("reached", reached).select(change.alias("c"))
              .groupBy("c.idx").agg(F.sum("c.who").alias("who"), F.sum("c.rows").alias("rows")))
    in_time = Window.orderBy("idx")  # one row per pane at most, however many visitors there are
    running = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    segments = points.select("idx", F.sum("who").over(running).alias("visitors"), F.sum("rows").over(running).alias("rows"),
                             F.lead("idx").over(in_time).alias("next_idx")).where("visitors > 0")
    return segments.select(F.explode(F.sequence("idx", F.col("next_idx") - 1)).alias("e"), "visitors", "rows").select(
        (F.col("e") * F.lit(slide_seconds * 1000)).alias("window_end_ms"), "visitors", "rows")
