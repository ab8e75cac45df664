"""Tables kept current by merging batches as they arrive.

* item window counts: each batch's page views are added to the counts of
  their item and window; late rows update old windows. Buckets are window
  days, so a batch rewrites only the days it touches.
* order status: each order's latest event by (event time, seq) and its event
  count; a late, older event never replaces a newer one. Buckets are a hash
  of the order id.

Both merges are associative, so the table does not depend on how the input
is cut into batches, and each batch is applied exactly once (see
``eventide.operators.upsert``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.columns import floor_div
from eventide.operators.ingest import good_order_events, type_order_events
from eventide.operators.upsert import hash_bucket, read_table_rows, upsert_batch
from eventide.plans.behavior import item_counts
from eventide.session import new_run_dir
from eventide.sources.tables import BEHAVIOR_LOG, ORDER_EVENTS, read_table

STATUS_BUCKETS = 64


# --- item window counts -----------------------------------------------------

def item_count_contribution(batch: DataFrame) -> DataFrame:
    counts = item_counts(batch)
    return counts.withColumn("bucket", floor_div(F.col("window_end_ms"), 86_400_000).cast("int"))


def combine_item_counts(rows: DataFrame) -> DataFrame:
    # With an item's windows side by side, far fewer bytes are moved and written. Rows of one
    # window are summed as they leave that sort: a hash table would hold them all once more.
    in_order = Window.partitionBy("bucket", "item_id").orderBy("window_end_ms")
    summed = rows.select("bucket", "item_id", "window_end_ms",
                         F.sum("view_count").over(in_order.rangeBetween(0, 0)).alias("view_count"),
                         F.lead("window_end_ms").over(in_order).alias("next_end_ms"))
    last_of_window = F.col("next_end_ms").isNull() | (F.col("next_end_ms") != F.col("window_end_ms"))
    return summed.where(last_of_window).drop("next_end_ms").sortWithinPartitions("bucket", "item_id", "window_end_ms")


def merge_behavior_batch(spark: SparkSession, table_dir: str, batch: DataFrame, batch_id: int) -> bool:
    """Add one batch of behavior rows to the item window counts table."""
    return upsert_batch(spark, table_dir, item_count_contribution(batch), batch_id, combine_item_counts, "item_id")


def read_item_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table_rows(spark, table_dir).select("item_id", "window_end_ms", "view_count")


# --- order status -----------------------------------------------------------

def order_status_contribution(typed: DataFrame) -> DataFrame:
    per_order = typed.groupBy("order_id").agg(
        F.max(F.struct("event_time", "seq", "event_type")).alias("last"),
        F.count(F.lit(1)).alias("events"))
    return per_order.withColumn("bucket", hash_bucket("order_id", STATUS_BUCKETS))


def combine_order_status(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("bucket", "order_id")
            .agg(F.max("last").alias("last"), F.sum("events").cast("bigint").alias("events")))


def merge_order_batch(spark: SparkSession, table_dir: str, raw_batch: DataFrame, batch_id: int) -> bool:
    """Type one batch of raw order events and upsert it into the status table."""
    typed = good_order_events(type_order_events(raw_batch))
    return upsert_batch(spark, table_dir, order_status_contribution(typed), batch_id,
                        combine_order_status, "order_id")


def read_order_status(spark: SparkSession, table_dir: str) -> DataFrame:
    rows = read_table_rows(spark, table_dir)
    return rows.select("order_id", F.col("last.event_type").alias("status"),
                       F.col("last.event_time").alias("status_time"),
                       F.col("last.seq").alias("last_seq"), "events")


# --- jobs over the landing tables ---------------------------------------------

def _slices(df: DataFrame, batches: int) -> list[DataFrame]:
    """The table cut into ``batches`` disjoint slices that together hold every row."""
    slot = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(batches))
    return [df.where(slot == i) for i in range(batches)]


def item_view_counts_merge(spark: SparkSession, base_dir: str, batches: int = 4,
                           table_dir: str | None = None) -> DataFrame:
    """Build the item window counts table by merging the behavior table in batches."""
    table_dir = table_dir or new_run_dir(spark, "item_view_counts_merge")
    for i, batch in enumerate(_slices(read_table(spark, base_dir, BEHAVIOR_LOG), batches)):
        merge_behavior_batch(spark, table_dir, batch, i)
    return read_item_counts(spark, table_dir)


def order_status_table(spark: SparkSession, base_dir: str, batches: int = 4,
                       table_dir: str | None = None) -> DataFrame:
    """Build the order status table by upserting the order events in seq-range batches."""
    table_dir = table_dir or new_run_dir(spark, "order_status_table")
    raw = read_table(spark, base_dir, ORDER_EVENTS)
    bounds = raw.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    if bounds["lo"] is not None:
        width = (bounds["hi"] - bounds["lo"]) // batches + 1
        for i in range(batches):
            lo = bounds["lo"] + i * width
            batch = raw.where((F.col("seq") >= lo) & (F.col("seq") < lo + width))
            merge_order_batch(spark, table_dir, batch, i)
    else:
        merge_order_batch(spark, table_dir, raw, 0)
    return read_order_status(spark, table_dir)
