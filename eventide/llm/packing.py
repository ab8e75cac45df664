"""Best-fit packing of documents into token sequences of a fixed length.

Documents become token pieces; groups of pieces are packed by best-fit
decreasing, and lower bounds from dual feasible functions certify how many
sequences a group needs at least. Groups above their bound give up every
sequence with room left, certified ones only those with much room; the released
pieces meet in new, fewer groups and are packed again, until the whole table
meets its bound, one group is left or an exchange saves nothing.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventide.llm.common import documents, saved, worker_model
from eventide.llm.word_bpe import WordIds

CAPACITY = 4096
END_OF_DOCUMENT = 1
GROUP_PIECES = 8192  # pieces packed together: bounds a task's memory


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY,
                 end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """The pieces of every document's ids, ``end_id`` after the last.

    Returns ``doc_id, piece, start, length, ids_crc32``. A null text counts as
    empty and gives one piece that holds only ``end_id``. Only documents longer
    than ``capacity`` are cut. ``tokenizer`` is a file every executor can read.
    """
    schema = StructType([docs.schema["doc_id"]]).add("piece", "integer").add("start", "long") \
        .add("length", "long").add("ids_crc32", "long")
    arrow = to_arrow_schema(schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, width = worker_model(WordIds, tokenizer).encode, end_id.to_bytes(4, "little"), 4 * capacity
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column("text")):
                ids = encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at:at + width]
                    rows.append(row)
                    found.append((piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = [pa.array(c, t) for c, t in zip(zip(*found), arrow.types[1:])] if found else \
                [pa.array([], t) for t in arrow.types[1:]]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows, pa.int64())), *columns],
                                             schema=arrow)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def sequences_needed(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that hold ``lengths``."""
    return sequences_for(np.bincount(lengths, minlength=capacity + 1), capacity)


def sequences_for(counts: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that hold ``counts[n]`` pieces of every length n.

    The largest of three families of dual feasible functions: plain totals,
    totals with pieces above ``capacity - e`` rounded up and those below ``e``
    dropped, and totals of lengths rounded down to steps of ``capacity / k``.
    """
    sizes = np.arange(capacity + 1)
    total = np.concatenate([[0], np.cumsum(counts * sizes)])  # tokens in pieces shorter than i
    number = np.concatenate([[0], np.cumsum(counts)])
    e = np.arange(capacity // 2 + 1)
    large = number[-1] - number[capacity - e + 1]
    cut = large * capacity + total[capacity - e + 1] - total[e]
    best = int(-(-cut.max() // capacity))
    for k in range(1, 33):
        scaled = (k + 1) * sizes
        # In units of capacity * k: exact multiples keep their size.
        value = np.where(scaled % capacity == 0, k * sizes, scaled // capacity * capacity)
        best = max(best, int(-(-int((counts * value).sum()) // (capacity * k))))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: each piece's sequence and offset, each sequence's room."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while a sequence has exactly r tokens of room
    room: list[int] = []
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fits = rooms >> size
        if fits:
            free = size + (fits & -fits).bit_length() - 1
            chosen = with_room[free].pop()
            if not with_room[free]:
                rooms ^= 1 << free
        else:
            free, chosen = capacity, len(room)
            room.append(capacity)
        sequence[i], offset[i] = chosen, capacity - free
        left = room[chosen] = free - size
        if left:
            with_room.setdefault(left, []).append(chosen)
            rooms |= 1 << left
    return sequence, offset, np.array(room, np.int64)


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place rows with a ``length`` of 1 to ``capacity`` into few sequences.

    Adds ``sequence_id`` (unique, otherwise any number) and ``offset`` (gapless
    from 0 in each sequence), replacing columns of these names; other columns
    stay. Equal rows are separate pieces. An empty table stays empty.
    """
    if "_group" in pieces.columns:
        raise ValueError("the column name _group is taken")
    pieces = pieces.drop("sequence_id", "offset", "_open", "_used", "_bound")
    schema = StructType([*pieces.schema.fields]).add("sequence_id", "long").add("offset", "long") \
        .add("_open", "boolean").add("_used", "long").add("_bound", "long").add("_group", "long")

    def pack_group(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy(np.int64)
        sequence, offset, room = best_fit(lengths, capacity)
        bound = sequences_needed(lengths, capacity)
        release = room > (capacity // 16 if len(room) == bound else 0)
        group = int(rows["_group"].iloc[0])
        return rows.assign(sequence_id=(group << 32) + sequence, offset=offset, _open=release[sequence],
                           _used=len(room), _bound=bound)

    counts = np.zeros(capacity + 1, np.int64)
    for length, number in pieces.groupBy("length").count().collect():  # a row per length
        counts[length] = number
    bound = sequences_for(counts, capacity)
    left, first, kept, used_before = int(counts.sum()), 0, [], None
    active, closed_sequences = pieces, 0
    while True:
        groups = max(1, -(-left // group_pieces))
        dealt = active.withColumn("_group", F.lit(first) + F.floor(F.rand(first) * groups))
        packed = saved(dealt.groupBy("_group").applyInPandas(pack_group, schema), "packing")
        by_group = packed.groupBy("_group").agg(
            F.first("_used").alias("used"), F.count_if("_open").alias("open_rows"),
            F.count_distinct(F.when(F.col("_open"), F.col("sequence_id"))).alias("open_sequences"))
        now = by_group.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("used", "open_rows", "open_sequences"))).first()
        if used_before is not None and now["used"] >= used_before:
            break  # the exchange saved nothing: the arrangement before it stays
        if kept:
            kept[-1] = kept[-1].filter(~F.col("_open"))
        kept.append(packed)
        if closed_sequences + now["used"] <= bound or groups == 1 or not now["open_rows"]:
            break
        closed_sequences += now["used"] - now["open_sequences"]
        left, first, used_before = now["open_rows"], first + groups, now["open_sequences"]
        active = packed.filter("_open").select(pieces.columns)
    out = kept[0]
    for more in kept[1:]:
        out = out.unionByName(more)
    return out.drop("_open", "_used", "_bound", "_group")


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Every document's token pieces with their places in packed sequences."""
    return pack(saved(token_pieces(docs, tokenizer, capacity), "token_pieces"), capacity)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_documents(documents(spark, tables_dir), tokenizer)
