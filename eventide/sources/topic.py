"""Message-topic source and sink (Kafka) for behavior lines.

Records use Spark's Kafka source schema: ``key, value`` (binary), ``topic``,
``partition``, ``offset``, ``timestamp`` and ``timestampType``. Reading
resumes from the query checkpoint; a consumer group id is optional and only
labels the consumer. Writing sends one unkeyed message per line from every
task in parallel, so the order of messages is not the file order.

The Kafka connector must be on the classpath (``spark-sql-kafka``). The
decoding and record-building steps are plain DataFrame code and work on any
DataFrame in the same schema, such as a landed copy of a topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_TOPIC = "hotitems"


def subscription(bootstrap_servers: str, topic: str = DEFAULT_TOPIC, starting_offsets: str = "latest",
                 group_id: str | None = None, max_records: int | None = None) -> dict[str, str]:
    """The source options that subscribe to ``topic``.

    A new query starts at ``starting_offsets``: ``latest``, ``earliest``, or JSON
    with an offset per partition. A restarted query continues from the offsets in
    its checkpoint instead. ``max_records`` bounds a micro-batch.
    """
    options = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic,
               "startingOffsets": starting_offsets, "failOnDataLoss": "true"}
    if group_id:
        options["kafka.group.id"] = group_id
    if max_records:
        options["maxOffsetsPerTrigger"] = str(max_records)
    return options


def read_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str = DEFAULT_TOPIC,
                      **options) -> DataFrame:
    """Subscribe to ``topic`` as a stream of records (see ``subscription``)."""
    return spark.readStream.format("kafka").options(**subscription(bootstrap_servers, topic, **options)).load()


def read_folder_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Text files that appear in ``folder`` as a stream of records, one per line.

    They stand in for a topic: same columns where a file has them, with null
    partition and offset.
    """
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.text(folder).select(F.encode("value", "UTF-8").alias("value"),
                                      F.lit(None).cast("int").alias("partition"), F.lit(None).cast("bigint").alias("offset"))


def line_records(lines: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Outgoing records for text lines: topic, null key, the UTF-8 bytes.

    Lines are copied unchanged, bad ones included, with no line break added.
    """
    return lines.select(F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"),
                        F.encode(F.col("value"), "UTF-8").alias("value"))


def write_topic(records: DataFrame, bootstrap_servers: str) -> None:
    """Send ``(topic, key, value)`` records; every task writes its own share."""
    (records.write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .save())
