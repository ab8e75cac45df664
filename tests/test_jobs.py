"""The file and streaming jobs as they are run: empty and all-bad input, line
numbers in files read as several blocks, topic options and the command line."""

from __future__ import annotations

import pytest

from eventide.plans import ingest, orders
from eventide.sources.tables import LINES_SCHEMA, ORDER_EVENTS_SCHEMA, TOPIC_RECORD_SCHEMA, table_path
from eventide.sources.topic import subscription
from eventide.streaming import __main__ as command

GOOD = "1,101,7,pv,1511658000"
REQUEST = "192.0.2.1 - u1 17/05/2015:10:05:03 +0000 GET /index.html"


@pytest.mark.parametrize("lines", [[], ["bad", ""]], ids=["empty", "all bad"])
def test_landing_jobs_survive(spark, tmp_path, lines):
    base = str(tmp_path)
    numbered = spark.createDataFrame(list(enumerate(lines)), LINES_SCHEMA)
    for table in ("behavior_lines", "access_lines"):
        numbered.write.parquet(table_path(base, table))
    records = [(None, line.encode(), "hotitems", 0, i, None, 0) for i, line in enumerate(lines)]
    spark.createDataFrame(records, TOPIC_RECORD_SCHEMA).write.parquet(table_path(base, "behavior_records"))
    events = [(i, "o", "create", line) for i, line in enumerate(lines)]
    spark.createDataFrame(events, ORDER_EVENTS_SCHEMA).write.parquet(table_path(base, "order_events"))
    for job in (ingest.behavior_ingest, ingest.access_log_ingest, ingest.behavior_records_decode, orders.order_events_typed):
        assert job(spark, base).count() == 0
    assert ingest.behavior_daily_table(spark, base, f"{base}/daily").count() == 0
    for job in (ingest.behavior_bad_lines, ingest.access_log_bad_lines):
        assert sorted(map(tuple, job(spark, base).collect())) == list(enumerate(lines))
    (tmp_path / "text").mkdir()
    (tmp_path / "text" / "a.txt").write_text("".join(f"{line}\n" for line in lines))
    for job in (ingest.hot_items_from_text, ingest.url_traffic_from_text):
        out = f"{base}/{job.__name__}"
        assert job(spark, f"{base}/text", out).count() == 0
        assert spark.read.parquet(f"{out}/quarantine").count() == len(lines)


@pytest.mark.parametrize("job,good", [(ingest.hot_items_from_text, GOOD), (ingest.url_traffic_from_text, REQUEST)])
def test_bad_lines_carry_their_number_across_blocks(spark, tmp_path, job, good):
    """Two files of a few thousand lines, each read as many blocks."""
    bad = {"one.txt": [1, 700, 2999], "two.txt": [2, 1500]}
    (tmp_path / "in").mkdir()
    for name, numbers in bad.items():
        lines = [f"bad {name} {n}" if n in numbers else good for n in range(1, 3001)]
        (tmp_path / "in" / name).write_text("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        job(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    found = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert found.count() == 5
    for row in found.collect():
        name = row["file_path"].rsplit("/", 1)[1]
        assert row["value"] == f"bad {name} {row['line_no']}"
    assert spark.read.parquet(f"{tmp_path}/out/parsed").select("file_path", "block_start").distinct().count() > 10


def test_unusable_rows_are_set_aside(spark, tmp_path, small_dir):
    typed = orders.order_events_typed(spark, small_dir, f"{tmp_path}/orders")
    aside = spark.read.parquet(f"{tmp_path}/orders/unusable_events")
    assert aside.count() > 0 and aside.count() + typed.count() == orders.raw_order_events(spark, small_dir).count()
    good = ingest.behavior_records_decode(spark, small_dir, f"{tmp_path}/records")
    landed = spark.read.parquet(f"{tmp_path}/records/records")
    bad = landed.where("status = 'quarantine'").select("partition", "offset", "value")
    assert good.count() + bad.count() == landed.count()
    assert sorted(map(str, bad.collect())) == sorted(map(str, ingest.unusable_records(spark, small_dir).collect()))


def test_topic_subscription():
    assert subscription("broker:9092") == {
        "kafka.bootstrap.servers": "broker:9092", "subscribe": "hotitems", "startingOffsets": "latest",
        "failOnDataLoss": "true"}
    chosen = subscription("b:1", "clicks", '{"clicks": {"0": 5}}', group_id="reports", max_records=1000)
    assert chosen["startingOffsets"] == '{"clicks": {"0": 5}}' and chosen["subscribe"] == "clicks"
    assert chosen["kafka.group.id"] == "reports" and chosen["maxOffsetsPerTrigger"] == "1000"


def test_command_line_choices():
    args = command.arguments(["hot_items", "/out", "--servers", "b:1", "--start", "earliest"])
    assert (args.topic, args.start, args.once) == ("hotitems", "earliest", False)
    for wrong in (["hot_items", "/out"], ["order_timeouts", "/out", "--servers", "b:1"]):
        with pytest.raises(SystemExit):
            command.arguments(wrong)


def test_hot_items_from_a_folder(spark, tmp_path, capsys):
    """Started twice: the second run takes up where the first has stopped."""
    folder, out = tmp_path / "in", str(tmp_path / "out")
    folder.mkdir()

    def run(name, lines):
        (folder / name).write_text("\n".join(lines) + "\n")
        command.main(["hot_items", out, "--folder", str(folder), "--once"])
        return capsys.readouterr().out

    first = run("a.csv", ["1,101,7,pv,1511658000", "2,101,7,pv,1511658001", "1,102,7,pv,1511658002", "nonsense",
                          "1,101,7,buy,1511661000"])
    second = run("b.csv", ["1,101,7,buy,1511690000"])
    ranked = spark.read.parquet(f"{out}/ranked")
    assert ranked.count() == 24 and ranked.select("window_end_ms", "rank").distinct().count() == 24
    assert first.count("No1101") + second.count("No1101") == 12 and first.count("No1101") > 0 < second.count("No1101")
    assert [bytes(r["value"]) for r in spark.read.parquet(f"{out}/quarantine").collect()] == [b"nonsense"]


def test_url_traffic_and_order_timeouts_from_a_folder(spark, tmp_path):
    (tmp_path / "log").mkdir()
    later = REQUEST.replace("10:05:03", "12:00:00")
    (tmp_path / "log" / "a.log").write_text(f"{REQUEST}\nbad\n{later}\n")
    command.main(["url_traffic", f"{tmp_path}/urls", "--folder", f"{tmp_path}/log", "--once"])
    assert spark.read.parquet(f"{tmp_path}/urls/counts").count() == 120
    assert [r["value"] for r in spark.read.parquet(f"{tmp_path}/urls/quarantine").collect()] == ["bad"]
    events = [(1, "a", "create", "100"), (2, "b", "create", "100"), (3, "a", "pay", "102"), (4, "c", "create", "500"),
              (5, "c", "pay", "x")]
    spark.createDataFrame(events, ORDER_EVENTS_SCHEMA).write.parquet(f"{tmp_path}/events")
    command.main(["order_timeouts", f"{tmp_path}/orders", "--folder", f"{tmp_path}/events", "--once"])
    assert [r["order_id"] for r in spark.read.parquet(f"{tmp_path}/orders/alerts").collect()] == ["b"]
    assert [r["order_id"] for r in spark.read.parquet(f"{tmp_path}/orders/matches").collect()] == ["a"]
    assert [r["seq"] for r in spark.read.parquet(f"{tmp_path}/orders/quarantine").collect()] == [5]
