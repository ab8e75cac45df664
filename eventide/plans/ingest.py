"""Landing jobs: raw lines and topic records to typed tables, plus the batch
file jobs that start from text files.

Parsing and quarantining happen in one pass: each job writes a single
dataset partitioned by ``status`` (``typed`` or ``quarantine``), so the raw
input is scanned once and either side is read back with partition pruning.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.columns import floor_div, page_view_filter_condition, utc_date
from eventide.operators.cleaning import FULL_WIDTH, behavior_meaning, distinct_events, with_item_categories
from eventide.operators.ingest import (
    ACCESS_COLUMNS,
    BEHAVIOR_COLUMNS,
    bad_records,
    decode_records,
    good_records,
    parse_access_lines,
    parse_behavior_lines,
)
from eventide.operators.ordered import prior_max
from eventide.operators.quality import offset_ranges
from eventide.operators.ranking import leaderboard_report, top_n
from eventide.operators.windows import sliding_counts
from eventide.session import new_run_dir, shared_dir
from eventide.sources.tables import ACCESS_LINES, BEHAVIOR_LINES, BEHAVIOR_LOG, BEHAVIOR_RECORDS, read_table
from eventide.sources.text import PLACE, read_lines, with_line_numbers
from eventide.sources.topic import DEFAULT_TOPIC, line_records, write_topic

TYPED = "typed"
QUARANTINE = "quarantine"


def land_parsed(parsed: DataFrame, typed_cols: list[str], id_cols: list[str], path: str) -> DataFrame:
    """Write typed rows and quarantined raw values as one status-partitioned set.

    Returns the written rows. Their schema is declared, so that an input
    without lines, or without good ones, reads back as an empty table.
    """
    raw = F.when(~F.col("ok"), F.col("value")).alias("value")
    status = F.when(F.col("ok"), F.lit(TYPED)).otherwise(F.lit(QUARANTINE)).alias("status")
    rows = parsed.select(*id_cols, *typed_cols, raw, status)
    rows.write.partitionBy("status").parquet(path)
    return parsed.sparkSession.read.schema(rows.schema).parquet(path)


def typed_rows(landed: DataFrame, cols: list[str]) -> DataFrame:
    return landed.where(F.col("status") == TYPED).select(*cols)


def quarantined(landed: DataFrame, cols: list[str]) -> DataFrame:
    return landed.where(F.col("status") == QUARANTINE).select(*cols)


# --- behavior lines -----------------------------------------------------------

def land_behavior_lines(spark: SparkSession, base_dir: str, out_dir: str | None) -> DataFrame:
    """Parse the raw behavior lines and land typed rows plus quarantine."""
    out_dir = out_dir or new_run_dir(spark, "behavior_ingest")
    parsed = parse_behavior_lines(read_table(spark, base_dir, BEHAVIOR_LINES))
    return land_parsed(parsed, BEHAVIOR_COLUMNS, ["line_no"], f"{out_dir}/behavior")


def behavior_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed behavior rows from raw comma-separated lines; bad lines set aside."""
    return typed_rows(land_behavior_lines(spark, base_dir, out_dir), ["line_no", *BEHAVIOR_COLUMNS])


def behavior_bad_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The quarantine of behavior lines that fail parsing: line number and text."""
    return quarantined(land_behavior_lines(spark, base_dir, out_dir), ["line_no", "value"])


def behavior_daily_table(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Land behavior lines into a table partitioned by UTC event date.

    Only the dates present in the input are replaced (dynamic partition
    overwrite), so re-running the same input leaves the table unchanged and
    other dates untouched. Bad lines go to a quarantine next to the table.
    Returns rows written per event date of this input.
    """
    if table_dir is None:
        source_key = hashlib.sha1(base_dir.encode()).hexdigest()[:12]
        table_dir = f"{shared_dir(spark)}/behavior_daily/{source_key}"
    landed = land_behavior_lines(spark, base_dir, None)
    quarantined(landed, ["line_no", "value"]).write.mode("overwrite").parquet(f"{table_dir}/_quarantine")
    typed = typed_rows(landed, ["line_no", *BEHAVIOR_COLUMNS]).withColumn("event_date", utc_date(F.col("event_time")))
    # Each date goes to few tasks, and so into few files; a large date is split.
    (typed.hint("rebalance", "event_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date").parquet(f"{table_dir}/data"))
    dates = typed.select("event_date").distinct()
    table = spark.read.schema(typed.schema).parquet(f"{table_dir}/data")
    return (table.join(dates, "event_date", "left_semi")
            .groupBy("event_date").agg(F.count(F.lit(1)).alias("rows")))


def behavior_clean_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The behavior table that analysts work on: each event once, in one spelling.

    Writes ``clean`` and, unchanged, rows whose behavior means nothing to
    ``quarantine``. See ``eventide.operators.cleaning``.
    """
    out_dir = out_dir or new_run_dir(spark, "behavior_clean_table")
    rows = read_table(spark, base_dir, BEHAVIOR_LOG).withColumn("meaning", behavior_meaning(F.col("behavior")))
    rows.where("meaning IS NULL").drop("meaning").write.parquet(f"{out_dir}/quarantine")
    clean = with_item_categories(distinct_events(rows.where("meaning IS NOT NULL")))
    clean.write.parquet(f"{out_dir}/clean")
    return spark.read.schema(clean.schema).parquet(f"{out_dir}/clean")


def hot_items_from_text(spark: SparkSession, text_path: str, out_dir: str, n: int = 3) -> DataFrame:
    """Batch hot items from behavior text files.

    Lines are parsed and validated; bad ones go to ``quarantine`` with their
    file, line number and text. Page views are counted per item in 60-minute
    windows sliding every 5 minutes and the top n per window are written as a
    table, along with one leaderboard report block per window. Returns the
    ranked table.
    """
    parsed = parse_behavior_lines(read_lines(spark, text_path, with_place=True), keep=PLACE)
    typed = land_text_lines(parsed, BEHAVIOR_COLUMNS, out_dir)
    views = typed.where(page_view_filter_condition(F.col("behavior")))
    counts = sliding_counts(views.select("item_id", "event_time"), ["item_id"])
    ranked = top_n(counts, ["window_end_ms"], [F.desc("view_count"), F.asc("item_id")], n).select(
        "window_end_ms", "item_id", "view_count", "rank")
    ranked.write.parquet(f"{out_dir}/hot_items")
    result = spark.read.schema(ranked.schema).parquet(f"{out_dir}/hot_items")
    leaderboard_report(result, "item_id").write.parquet(f"{out_dir}/reports")
    return result


def land_text_lines(parsed: DataFrame, typed_cols: list[str], out_dir: str) -> DataFrame:
    """Land lines parsed from text files under ``out_dir``; returns the typed rows.

    ``quarantine`` gets the bad lines with their file and line number.
    """
    landed = land_parsed(parsed, typed_cols, PLACE, f"{out_dir}/parsed")
    bad = with_line_numbers(quarantined(landed, [*PLACE, "value"]), landed)
    bad.select("file_path", "line_no", "value").write.parquet(f"{out_dir}/quarantine")
    return typed_rows(landed, typed_cols)


# --- access log -------------------------------------------------------------

def land_access_lines(spark: SparkSession, base_dir: str, out_dir: str | None) -> DataFrame:
    """Parse the raw access-log lines and land typed rows plus quarantine."""
    out_dir = out_dir or new_run_dir(spark, "access_log_ingest")
    parsed = parse_access_lines(read_table(spark, base_dir, ACCESS_LINES))
    return land_parsed(parsed, ACCESS_COLUMNS, ["line_no"], f"{out_dir}/access")


def access_log_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed requests from raw access-log lines; bad lines set aside."""
    return typed_rows(land_access_lines(spark, base_dir, out_dir), ["line_no", *ACCESS_COLUMNS])


def access_log_bad_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The quarantine of access-log lines that fail parsing."""
    return quarantined(land_access_lines(spark, base_dir, out_dir), ["line_no", "value"])


def url_traffic_from_text(spark: SparkSession, text_path: str, out_dir: str) -> DataFrame:
    """Batch url traffic from access-log text files.

    Counts requests per url in 10-minute windows sliding every 5 seconds and
    writes them as a table, which is returned. Bad lines go to ``quarantine``
    with their file, line number and text.
    """
    parsed = parse_access_lines(read_lines(spark, text_path, with_place=True), keep=PLACE)
    requests = land_text_lines(parsed, ACCESS_COLUMNS, out_dir).select("url", "event_time")
    counts = sliding_counts(requests, ["url"], size="10 minutes", slide="5 seconds")
    counts.write.parquet(f"{out_dir}/url_counts")
    return spark.read.schema(counts.schema).parquet(f"{out_dir}/url_counts")


# --- topic records ------------------------------------------------------------

def records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, BEHAVIOR_RECORDS)


def behavior_records_decode(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed behavior rows from topic records; unusable records are set aside
    with their partition, offset and raw value."""
    out_dir = out_dir or new_run_dir(spark, "behavior_records_decode")
    landed = land_parsed(decode_records(records(spark, base_dir)), BEHAVIOR_COLUMNS, ["partition", "offset"],
                         f"{out_dir}/records")
    return typed_rows(landed, ["partition", "offset", *BEHAVIOR_COLUMNS])


def unusable_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that cannot be decoded, with partition, offset and raw value."""
    return bad_records(decode_records(records(spark, base_dir)))


def topic_offset_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: offset range, record count and missing offsets."""
    return offset_ranges(records(spark, base_dir))


def late_records(spark: SparkSession, base_dir: str, delay_seconds: int = 1) -> DataFrame:
    """Usable records trailing their partition's highest earlier event time by more than the delay."""
    usable = good_records(decode_records(records(spark, base_dir))).withColumn("t_us", F.unix_micros("event_time"))
    scanned = prior_max(usable, ["partition"], "offset", "t_us", "prior_us")
    late = scanned.where(F.col("t_us") < F.col("prior_us") - F.lit(delay_seconds * 1_000_000))
    return late.select("partition", "offset", "event_time",
                       floor_div(F.col("prior_us") - F.col("t_us"), 1_000_000).alias("behind_seconds"))


def publish_behavior_records(spark: SparkSession, base_dir: str, topic: str = DEFAULT_TOPIC,
                             bootstrap_servers: str | None = None) -> DataFrame:
    """Outgoing topic records for every behavior line, sent when a broker is given."""
    out = line_records(read_table(spark, base_dir, BEHAVIOR_LINES), topic)
    if bootstrap_servers:
        write_topic(out, bootstrap_servers)
    return out


# --- result SQL (DuckDB, tables registered as views under their names) -----

def _behavior_parse_sql(source: str, ids: str, text: str) -> str:
    """Typed behavior fields of ``text`` for each row of ``source``, plus ``ok``."""
    integer = r"'[ \t\r]*[+-]?[0-9]+[ \t\r]*'"
    blanks = r"' ' || chr(9) || chr(13)"
    return f"""
WITH f AS (SELECT {ids}, {text} AS value, string_split({text}, ',') AS p FROM {source}),
t AS (
  SELECT *,
    CASE WHEN regexp_full_match(p[1], {integer}) THEN TRY_CAST(trim(p[1], {blanks}) AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(p[2], {integer}) THEN TRY_CAST(trim(p[2], {blanks}) AS BIGINT) END AS item_id,
    CASE WHEN regexp_full_match(p[3], {integer}) THEN TRY_CAST(trim(p[3], {blanks}) AS INTEGER) END AS category_id,
    p[4] AS behavior,
    CASE WHEN regexp_full_match(p[5], {integer}) THEN TRY_CAST(trim(p[5], {blanks}) AS BIGINT) END AS sec
  FROM f)
SELECT *, to_timestamp(sec) AS event_time,
       coalesce(len(p) >= 5 AND user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
                AND sec IS NOT NULL, false) AS ok
FROM t
"""


PARSED_BEHAVIOR_LINES_SQL = _behavior_parse_sql("behavior_lines", "line_no", "value")

BEHAVIOR_INGEST_SQL = f"""
SELECT line_no, user_id, item_id, category_id, behavior, event_time
FROM ({PARSED_BEHAVIOR_LINES_SQL}) x WHERE ok
"""

BEHAVIOR_BAD_LINES_SQL = f"SELECT line_no, value FROM ({PARSED_BEHAVIOR_LINES_SQL}) x WHERE NOT ok"

BEHAVIOR_DAILY_TABLE_SQL = f"""
SELECT CAST(make_timestamp(sec // 86400 * 86400000000) AS DATE) AS event_date, count(*) AS rows
FROM ({PARSED_BEHAVIOR_LINES_SQL}) x WHERE ok GROUP BY ALL
"""

BEHAVIOR_CLEAN_TABLE_SQL = f"""
WITH l AS (SELECT *, regexp_replace(translate(behavior, '{FULL_WIDTH}ABCDEFGHIJKLMNOPQRSTUVWXYZ',
    repeat('abcdefghijklmnopqrstuvwxyz', 3)), '[^a-z]', '', 'g') AS w FROM behavior_log),
m AS (SELECT *, CASE WHEN contains(w, 'pv') THEN 'pv' WHEN w IN ('cart', 'fav', 'buy') THEN w END AS meaning FROM l),
e AS (SELECT user_id, item_id, min(category_id) AS category_id, meaning AS behavior, event_time
      FROM m WHERE meaning IS NOT NULL GROUP BY ALL),
c AS (SELECT item_id, category_id FROM e WHERE category_id IS NOT NULL GROUP BY item_id, category_id
      QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY count(*) DESC, category_id) = 1)
SELECT e.user_id, e.item_id, coalesce(e.category_id, c.category_id) AS category_id, behavior, event_time
FROM e LEFT JOIN c USING (item_id)
"""

DECODED_RECORDS_SQL = _behavior_parse_sql(
    "behavior_records", "partition, \"offset\"",
    "CASE WHEN value IS NOT NULL AND TRY(decode(value)) IS NOT NULL THEN decode(value) END")

BEHAVIOR_RECORDS_DECODE_SQL = f"""
SELECT partition, "offset", user_id, item_id, category_id, behavior, event_time
FROM ({DECODED_RECORDS_SQL}) x WHERE ok
"""

TOPIC_OFFSET_RANGES_SQL = """
SELECT topic, partition, min("offset") AS min_offset, max("offset") AS max_offset, count(*) AS records,
       max("offset") - min("offset") + 1 - count(*) AS missing
FROM behavior_records GROUP BY topic, partition
"""

LATE_RECORDS_SQL = f"""
SELECT partition, "offset", event_time, (prior - sec) AS behind_seconds
FROM (SELECT *, max(sec) OVER (PARTITION BY partition ORDER BY "offset"
                               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM ({DECODED_RECORDS_SQL}) x WHERE ok)
WHERE sec < prior - 1
"""

PUBLISH_BEHAVIOR_RECORDS_SQL = "SELECT 'hotitems' AS topic, CAST(NULL AS BLOB) AS key, encode(value) AS value FROM behavior_lines"
