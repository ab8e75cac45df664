"""Reading the raw landing tables.

Every input is one Parquet dataset per table inside a base folder, named
``<table>.parquet``. Reads are lazy: filters and projections applied later are
pushed into the Parquet scan by the optimizer.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

BEHAVIOR_LOG = "behavior_log"
SALE_LOG = "sale_log"
BEHAVIOR_LINES = "behavior_lines"
BEHAVIOR_RECORDS = "behavior_records"
ACCESS_LINES = "access_lines"
ORDER_EVENTS = "order_events"

# Schemas of the landing tables, used where a stream must declare its input.
BEHAVIOR_LOG_SCHEMA = ("user_id BIGINT, item_id BIGINT, category_id INT, "
                       "behavior STRING, event_time TIMESTAMP")
LINES_SCHEMA = "line_no BIGINT, value STRING"
TOPIC_RECORD_SCHEMA = ("key BINARY, value BINARY, topic STRING, partition INT, "
                       "offset BIGINT, timestamp TIMESTAMP, timestampType INT")
ORDER_EVENTS_SCHEMA = "seq BIGINT, order_id STRING, event_type STRING, event_time STRING"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Load one landing table from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_stream_table(spark: SparkSession, base_dir: str, name: str, schema: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landing table as a file stream.

    New files that appear in the table's folder (or next to the single file)
    become new micro-batches; the schema is declared, never inferred.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if "://" not in path and os.path.isfile(path):
        # A file stream watches a folder: watch the base folder for this name.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
    return reader.parquet(path)
