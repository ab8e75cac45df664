"""Streaming landing of topic records, typed or set aside.

Records (Kafka source schema) are decoded as in batch: usable records become
typed behavior rows keyed by (partition, offset); the rest go to a
quarantine with their raw value. No watermark applies to landing, so late
records are kept. The checkpoint holds the consumed offsets and the routed
writes replace a replayed batch, so a restarted query neither loses nor
duplicates records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.ingest import bad_records, decode_records, good_records
from eventide.streaming.sinks import start_routed


def start_record_landing(records: DataFrame, table_path: str, quarantine_path: str,
                         checkpoint: str, name: str | None = None,
                         trigger: dict | None = None) -> StreamingQuery:
    """Append typed rows to ``table_path`` and unusable records to the quarantine."""
    decoded = decode_records(records)
    return start_routed(decoded, {table_path: good_records, quarantine_path: bad_records},
                        checkpoint, name, trigger)
