"""Run a streaming job from the command line.

    spark-submit --packages org.apache.spark:spark-sql-kafka-0-10_2.13:4.1.2 --py-files eventide.zip \\
        -m eventide.streaming hot_items /shared/hot_items --servers broker:9092 --topic hotitems
    python -m eventide.streaming url_traffic /shared/urls --folder /incoming/access_logs

Lines come from a message topic or from text files that appear in a folder. Order
events are Parquet files with the columns of ``order_events``. The job writes below
its own folder and goes on from there when it is started again; ``--once`` makes it
stop after all that has arrived.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from eventide.session import build_session
from eventide.sources.tables import ORDER_EVENTS_SCHEMA
from eventide.sources.topic import DEFAULT_TOPIC, read_folder_stream, read_topic_stream
from eventide.streaming import jobs

JOBS = {
    "hot_items": lambda source, folder, trigger: jobs.start_hot_items(source, folder, printed=True, trigger=trigger),
    "url_traffic": lambda source, folder, trigger: jobs.start_url_traffic(jobs.lines_of(source), folder, trigger=trigger),
    "order_timeouts": lambda source, folder, trigger: jobs.start_order_timeouts(source, folder, trigger=trigger),
    "cart_reminders": lambda source, folder, trigger: jobs.start_cart_reminders(jobs.behavior_of(source), folder, trigger=trigger),
}


def arguments(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="eventide.streaming", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("output", help="the job's own folder")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--servers", help="message brokers, host:port with commas between")
    source.add_argument("--folder", help="folder in which input files appear")
    parser.add_argument("--topic", default=DEFAULT_TOPIC)
    parser.add_argument("--start", default="latest", help="where a new job starts: latest, earliest, or JSON offsets")
    parser.add_argument("--max-records", type=int, help="most records from a topic in a micro-batch")
    parser.add_argument("--once", action="store_true", help="stop after all that has arrived")
    args = parser.parse_args(argv)
    if args.job == "order_timeouts" and not args.folder:
        parser.error("order_timeouts reads Parquet files: give --folder")
    return args


def source_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.servers:
        return read_topic_stream(spark, args.servers, args.topic, starting_offsets=args.start, max_records=args.max_records)
    if args.job == "order_timeouts":
        return spark.readStream.schema(ORDER_EVENTS_SCHEMA).parquet(args.folder)
    return read_folder_stream(spark, args.folder)


def main(argv: list[str] | None = None) -> None:
    args = arguments(argv)
    spark = build_session(f"eventide-{args.job}")
    trigger = {"availableNow": True} if args.once else None
    for query in JOBS[args.job](source_stream(spark, args), args.output, trigger):
        query.awaitTermination()


if __name__ == "__main__":
    main()
