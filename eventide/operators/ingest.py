"""Turning raw lines, topic records and string events into typed rows.

Each parser returns one DataFrame that carries both the typed columns and an
``ok`` flag, so a single scan feeds the typed table and its quarantine; the
``good_*`` and ``bad_*`` helpers project the two sides. Validity is decided
by explicit expressions (regular expressions plus ``try_cast``) instead of
relying on ANSI casts failing, so the outcome does not depend on ANSI mode or
on which columns a later step prunes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.columns import (
    SPACED_INTEGER_TEXT,
    access_log_time,
    epoch_seconds_to_time,
    strict_int,
    strict_long,
)

BEHAVIOR_COLUMNS = ["user_id", "item_id", "category_id", "behavior", "event_time"]
ACCESS_COLUMNS = ["ip", "user_id", "event_time", "method", "url"]


def behavior_fields(text: Column) -> list[Column]:
    """Typed behavior fields of one comma-separated line, plus its validity.

    Layout: ``user_id,item_id,category_id,behavior,epoch_seconds``; no header,
    no quoting, fields after the fifth ignored. Ids and the time are strict
    integers (blanks around them allowed); the behavior is kept as written.
    """
    fields = F.split(text, ",", -1)
    user_id = strict_long(F.get(fields, 0))
    item_id = strict_long(F.get(fields, 1))
    category_id = strict_int(F.get(fields, 2))
    behavior = F.get(fields, 3)
    event_time = epoch_seconds_to_time(strict_long(F.get(fields, 4)))
    ok = ((F.size(fields) >= 5) & user_id.isNotNull() & item_id.isNotNull()
          & category_id.isNotNull() & event_time.isNotNull())
    return [user_id.alias("user_id"), item_id.alias("item_id"),
            category_id.alias("category_id"), behavior.alias("behavior"),
            event_time.alias("event_time"), F.coalesce(ok, F.lit(False)).alias("ok")]


def parse_behavior_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Lines (``value`` plus id columns, ``line_no`` by default) to typed
    behavior columns plus ``ok``."""
    ids = ["line_no"] if keep is None else keep
    return lines.select(*ids, "value", *behavior_fields(F.col("value")))


def good_behavior(parsed: DataFrame) -> DataFrame:
    return parsed.where("ok").select("line_no", *BEHAVIOR_COLUMNS)


def bad_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("ok")).select("line_no", "value")


def parse_access_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Access-log lines (``value`` plus id columns, ``line_no`` by default) to
    typed requests plus ``ok``.

    Fields are split at every single space, so a double space makes an empty
    field and tabs do not separate. Kept: field 0 (ip), 2 (user), 3 (time in
    ``d/M/yyyy:H:m:s``, read as UTC), 5 (method) and 6 (url, with its query
    string). The zone field is written by the server but not applied.
    """
    ids = ["line_no"] if keep is None else keep
    # Steps of their own, so that a line is split once for all its columns; what follows the url stays whole.
    split = lines.select(*ids, "value", F.split(F.col("value"), " ", 8).alias("fields"))
    timed = split.select("*", access_log_time(F.get("fields", F.lit(3))).alias("event_time"))
    ok = (F.size("fields") >= 7) & F.col("event_time").isNotNull()
    return timed.select(
        *ids, "value", F.get("fields", F.lit(0)).alias("ip"), F.get("fields", F.lit(2)).alias("user_id"),
        "event_time", F.get("fields", F.lit(5)).alias("method"),
        F.get("fields", F.lit(6)).alias("url"), F.coalesce(ok, F.lit(False)).alias("ok"))


def good_access(parsed: DataFrame) -> DataFrame:
    return parsed.where("ok").select("line_no", *ACCESS_COLUMNS)


def decode_records(records: DataFrame) -> DataFrame:
    """Topic records (Kafka source schema) to typed behavior columns plus ``ok``.

    A record is usable when its value is present, is valid UTF-8 and holds a
    good behavior line. Event time comes from the line, never from the record
    timestamp. ``partition`` and ``offset`` identify the record.
    """
    text = F.col("value").cast("string")
    valid_text = F.when(F.col("value").isNotNull() & F.is_valid_utf8(text), text)
    fields = behavior_fields(valid_text)
    return records.select("partition", "offset", "value", *fields)


def good_records(decoded: DataFrame) -> DataFrame:
    return decoded.where("ok").select("partition", "offset", *BEHAVIOR_COLUMNS)


def bad_records(decoded: DataFrame) -> DataFrame:
    return decoded.where(~F.col("ok")).select("partition", "offset", "value")


def type_order_events(events: DataFrame) -> DataFrame:
    """Raw string order events to typed events plus ``ok``.

    The time is usable when, without surrounding spaces, it is a base-10
    64-bit integer of epoch seconds (even if it looks like milliseconds).
    Order id and type are kept exactly as written.
    """
    seconds = strict_long(F.col("event_time"), SPACED_INTEGER_TEXT)
    typed_time = epoch_seconds_to_time(seconds)
    return events.select(
        "seq", "order_id", "event_type", typed_time.alias("event_time"),
        F.col("event_time").alias("raw_time"),
        F.coalesce(typed_time.isNotNull(), F.lit(False)).alias("ok"))


def good_order_events(typed: DataFrame) -> DataFrame:
    return typed.where("ok").select("seq", "order_id", "event_type", "event_time")


def bad_order_events(typed: DataFrame) -> DataFrame:
    return typed.where(~F.col("ok")).select(
        "seq", "order_id", "event_type", F.col("raw_time").alias("event_time"))
