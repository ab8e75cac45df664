"""Jobs without a fixed result: forecasts, recommendations and the payment model."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from eventide import __main__ as command
from eventide.plans import behavior, orders
from eventide.sources.tables import BEHAVIOR_LOG, BEHAVIOR_LOG_SCHEMA, table_path

START = dt.datetime(2020, 1, 6, tzinfo=dt.timezone.utc)


def write_views(spark, folder, rows):
    """Made-up page views of ``(user, item, hours after the start)``."""
    data = [(u, i, 1, "pv", START + dt.timedelta(hours=h)) for u, i, h in rows]
    spark.createDataFrame(data, BEHAVIOR_LOG_SCHEMA).write.parquet(table_path(str(folder), BEHAVIOR_LOG))


def test_forecasts_share_one_hour(spark, tmp_path):
    rows = [(u, 1, h) for h in range(48) for u in range(30)]          # steady
    rows += [(u, 2, h) for h in (0, 1) for u in range(5)]             # not viewed for long
    rows += [(u, 3, 47) for u in range(8)] + [(0, 3, 24)] * 4         # new, and some a day before the target
    rows += [(0, 1, 90_000)]                                          # a time far in the future
    write_views(spark, tmp_path, rows)
    got = {r["item_id"]: (r["hour_start"].timestamp(), r["last_hour_views"], round(r["forecast_views"], 6))
           for r in behavior.item_view_forecast(spark, str(tmp_path)).collect()}
    hour = (START + dt.timedelta(hours=48)).timestamp()
    assert got == {1: (hour, 30, 30.0), 2: (hour, 0, 0.0), 3: (hour, 8, round(0.5 * 8 + 0.3 * 8 / 3 + 0.2 * 4, 6))}


def test_payment_model_scores_later_creates(spark, small_dir):
    scored = orders.order_payment_model(spark, small_dir)
    creates = orders.typed_order_events(spark, small_dir).where("event_type = 'create'")
    row = scored.agg(F.count("*").alias("n"), F.min("p_paid").alias("low"), F.max("p_paid").alias("high")).first()
    assert 0 < row["n"] < 0.5 * creates.count() and 0 <= row["low"] < row["high"] <= 1


def test_payment_model_works_features_out_once(spark, small_dir):
    read = orders.order_payment_model(spark, small_dir).inputFiles()
    assert read and all("/features/" in file for file in read)  # not the raw events again


def test_command_line_prints_every_row(spark, tmp_path, capsys):
    write_views(spark, tmp_path, [(1, i, 0) for i in range(30)])
    command.main(["hourly_item_views", str(tmp_path)])
    assert len(capsys.readouterr().out.splitlines()) == 30
    command.main(["hourly_item_views", str(tmp_path), f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").count() == 30
