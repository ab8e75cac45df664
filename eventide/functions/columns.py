"""Column expressions shared by the jobs.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation and never leaves the JVM. Time arithmetic works on epoch
values, which keeps results independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A base-10 integer with an optional sign, surrounded by any mix of spaces,
# tabs and carriage returns. \z is the very end; $ also matches before a line break.
INTEGER_TEXT = r"^[ \t\r]*[+-]?[0-9]+[ \t\r]*\z"
# The same without surrounding blanks other than plain spaces.
SPACED_INTEGER_TEXT = r"^ *[+-]?[0-9]+ *\z"

# Largest magnitude of epoch seconds whose microseconds fit a timestamp.
MAX_EPOCH_SECONDS = 9_223_372_036_854


def _blank_trimmed(c: Column) -> Column:
    return F.regexp_replace(c, r"^[ \t\r]+|[ \t\r]+\z", "")


def strict_long(c: Column, pattern: str = INTEGER_TEXT) -> Column:
    """Text to BIGINT when it is exactly an integer that fits; else null."""
    text = _blank_trimmed(c)
    return F.when(c.rlike(pattern), text.try_cast("bigint"))


def strict_int(c: Column, pattern: str = INTEGER_TEXT) -> Column:
    """Text to INT when it is exactly an integer that fits; else null."""
    text = _blank_trimmed(c)
    return F.when(c.rlike(pattern), text.try_cast("int"))


def seconds_in_range(seconds: Column) -> Column:
    return seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def epoch_seconds_to_time(seconds: Column) -> Column:
    """Epoch seconds (BIGINT) to a timestamp, null when out of range."""
    return F.when(seconds_in_range(seconds), F.timestamp_seconds(seconds))


def epoch_ms(ts: Column) -> Column:
    """Timestamp to epoch milliseconds (BIGINT)."""
    return F.unix_millis(ts)


def is_page_view(behavior: Column) -> Column:
    """A page view: behavior contains ``pv``, case-sensitive, untrimmed.

    ``app_pv`` and `` pv`` pass; ``PV`` and null do not. Null input gives
    false, so the expression can be used directly as a count condition.
    """
    return F.coalesce(behavior.contains("pv"), F.lit(False))


def page_view_filter_condition(behavior: Column) -> Column:
    """``is_page_view`` for ``where``: a null result already drops the row.

    Without the ``coalesce`` wrapper the condition reaches the Parquet scan as
    a pushed string filter, so row groups whose statistics rule out ``pv``
    are skipped.
    """
    return behavior.contains("pv")


def floor_div(value: Column, divisor: int) -> Column:
    """Integer floor division of a BIGINT column by a positive constant."""
    d = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, d), d)


def floor_to(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    micros = F.unix_micros(ts)
    size = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, size))


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return floor_to(ts, 3600)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), 86_400_000_000).cast("int"))


def access_log_time(text: Column) -> Column:
    """Parse ``d/M/yyyy:H:m:s`` (one or two digits, four-digit year) as UTC.

    Anything before or after the time, a day or month out of range, an hour
    of 24 or a second of 60 gives null.
    """
    pattern = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}):([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"
    made = F.regexp_replace(text, pattern, "$3-$2-$1 $4:$5:$6Z").try_cast("timestamp")
    return F.when(text.rlike(pattern), made)
