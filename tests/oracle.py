"""Compare a Spark result with DuckDB SQL over the same Parquet tables.

Rows are compared as multisets after normalising types: timestamps become
epoch microseconds, dates days since the epoch, floats are rounded and binaries bytes.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["behavior_log", "behavior_lines", "behavior_records", "access_lines", "order_events", "sale_log"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base_dir}/{t}.parquet'")
    return con


def _spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(f.dataType, T.DateType):
            c = F.unix_date(c).cast("bigint")
        cols.append(c.alias(f.name))
    return [tuple(r) for r in df.select(*cols).collect()]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return v.isoformat()
    return v


def _duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    rel = con.sql(sql)
    exprs = []
    for name, typ in zip(rel.columns, rel.types):
        q = f'"{name}"'
        t = str(typ).upper()
        if t.startswith("TIMESTAMP"):
            exprs.append(f"epoch_us({q}) AS {q}")
        elif t == "DATE":
            exprs.append(f"date_diff('day', DATE '1970-01-01', {q}) AS {q}")
        else:
            exprs.append(q)
    return con.sql(f"SELECT {', '.join(exprs)} FROM ({sql}) s").fetchall()


def same_rows(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[bool, str]:
    got = Counter(tuple(_norm(v) for v in r) for r in _spark_rows(df))
    exp = Counter(tuple(_norm(v) for v in r) for r in _duck_rows(con, sql))
    if got == exp:
        return True, ""
    extra = list((got - exp).elements())[:3]
    missing = list((exp - got).elements())[:3]
    return False, f"spark={sum(got.values())} sql={sum(exp.values())} extra={extra} missing={missing}"
