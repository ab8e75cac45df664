"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Two 64-bit fingerprints within 4 bits agree on at least 2 of 6 runs of bits, so
each distinct fingerprint is filed under its 15 pairs of runs and only meets
others with the same bits there. Within such a bucket a table of Hamming
distances to reference fingerprints discards most pairs: distances to one
reference differ by no more than the fingerprints themselves do. Survivors are
verified on the fingerprints. Buckets hand out links that join groups, never
all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructType

from eventide.llm.common import documents, saved, with_others_aside, with_row_id, worker_model
from eventide.operators.graph import component_labels

SHINGLE_WORDS, MAX_BITS = 4, 4
REFERENCES = np.random.default_rng(7).integers(0, 2**64, 16, np.uint64)
LARGE_BUCKET = 4096  # fingerprints; larger buckets are filed again by their other bits


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """XXH64 (seed 42) of each run of ``shingle_words`` words, joined by spaces.

    ASCII letters are lower-cased and ASCII white space separates words. A text
    of fewer words is one shingle; a text without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    first = min(shingle_words, len(words)) - 1
    starts = np.concatenate([[0], ends[:len(ends) - first - 1] + 1]).tolist()
    return np.array([xxhash.xxh64_intdigest(line[a:b], 42) for a, b in zip(starts, ends[first:].tolist())], np.uint64)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority bits of the hashes of all word shingles; 0 for a text without words."""
    hashes = shingle_hashes(text, shingle_words)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, bits``: the fingerprint as a signed 64-bit number. Null texts are empty."""
    schema = StructType([docs.schema["doc_id"]]).add("bits", LongType())
    arrow = to_arrow_schema(schema)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_model.cache_clear()
        for batch in batches:
            found = [fingerprint(t.as_py() or b"", shingle_words) for t in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))], schema=arrow)

    return docs.select("doc_id", "text").mapInArrow(hashed, schema)


def bit_runs(free: int, parts: int) -> list[int]:
    """The set bits of ``free`` cut into ``parts`` masks of nearly equal size."""
    bits = [b for b in range(64) if free >> b & 1]
    return [sum(1 << b for b in run) for run in np.array_split(np.array(bits, dtype=object), parts)]


def filing_masks(free: int, max_bits: int) -> list[int]:
    """Masks of which any two numbers within ``max_bits`` agree on at least one."""
    return [a | b for a, b in combinations(bit_runs(free, max_bits + 2), 2)]


def unite(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of rows ``a[i]`` and ``b[i]``; a label is its group's smallest row."""
    while True:
        one, two = label[a], label[b]
        differ = one != two
        if not differ.any():
            return
        np.minimum.at(label, np.maximum(one, two)[differ], np.minimum(one, two)[differ])
        while not np.array_equal(jumped := label[label], label):
            label[:] = jumped


def links(bits: np.ndarray, bucket: np.ndarray, free: int, max_bits: int) -> Iterator[np.ndarray]:
    """Pairs of row numbers that join all rows of a bucket within ``max_bits``.

    ``bucket`` is sorted. Pairs that earlier pairs already join are left out.
    """
    starts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
    size = np.diff(np.append(starts, len(bucket)))
    if free.bit_count() > 2 * (max_bits + 2):
        for start, n in zip(starts[size > LARGE_BUCKET], size[size > LARGE_BUCKET]):
            for mask in filing_masks(free, max_bits):
                part = bits[start:start + n] & np.uint64(mask)
                order = np.argsort(part, kind="stable")
                for pair in links(bits[start:start + n][order], part[order], free & ~mask, max_bits):
                    yield order[pair] + start
        small = np.repeat(size <= LARGE_BUCKET, size)
    else:
        small = np.ones(len(bits), bool)
    near = np.bitwise_count(bits[:, None] ^ REFERENCES).astype(np.int8)
    label = np.arange(len(bits))
    rows, shift = np.flatnonzero(small), 0
    while len(rows):
        shift += 1
        rows = rows[rows + shift < len(bits)]
        rows = rows[bucket[rows] == bucket[rows + shift]]
        a = rows[label[rows] != label[rows + shift]]
        for reference in range(near.shape[1]):
            a = a[np.abs(near[a, reference] - near[a + shift, reference]) <= max_bits]
        a = a[np.bitwise_count(bits[a] ^ bits[a + shift]) <= max_bits]
        if len(a):
            unite(label, a, a + shift)
            yield np.stack([a, a + shift])


def linked(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``src, dst`` that join all distinct ``bits`` within ``max_bits``, directly or by steps."""
    masks = [np.uint64(m).view(np.int64).item() for m in filing_masks(2**64 - 1, max_bits)]
    filed = distinct.select("bits", F.posexplode(F.array(*(F.lit(m) for m in masks))).alias("run", "mask")) \
        .select("run", F.col("bits").bitwiseAND(F.col("mask")).alias("part"), "bits")
    schema = StructType().add("src", LongType()).add("dst", LongType())
    arrow = to_arrow_schema(schema)

    def join_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), np.int64)
        for batch in batches:
            new = np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])
            held = np.concatenate([held, new], axis=1)
            last = (held[:2] == held[:2, -1:]).all(axis=0)  # this bucket may go on
            yield from found(held[:, ~last])
            held = held[:, last]
        yield from found(held)

    def found(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        for run in np.unique(rows[0]):
            _, part, bits = rows[:, rows[0] == run]
            free = (2**64 - 1) & ~(masks[run] % 2**64)
            for a, b in links(bits.view(np.uint64), part, free, max_bits):
                yield pa.RecordBatch.from_arrays([pa.array(bits[a]), pa.array(bits[b])], schema=arrow)

    return filed.repartition("run", "part").sortWithinPartitions("run", "part").mapInArrow(join_buckets, schema)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, bits, component_id`` for every document.

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints that
    differ in ``max_bits`` or fewer. Equal fingerprints always link, those of
    empty texts included.
    """
    marked = saved(fingerprints(docs, shingle_words), "fingerprints")
    first = marked.groupBy("bits").agg(F.min("doc_id").alias("first_doc"))
    labels = component_labels(saved(linked(first.select("bits"), max_bits), "fingerprint_links"))
    named = first.join(labels, F.col("bits") == F.col("node"), "left") \
        .select("bits", "first_doc", F.coalesce("label", "bits").alias("label"))
    smallest = named.groupBy("label").agg(F.min("first_doc").alias("component_id"))
    components = named.join(smallest, "label").select("bits", "component_id")
    return marked.join(components, "bits").select("doc_id", "bits", "component_id")


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: the smallest id of a group stays.

    Where ids repeat or are null, an arbitrary row of the group stays.
    """
    def first_rows(rows: DataFrame) -> DataFrame:
        rows = with_row_id(rows, "row")
        groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "text"))
        first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row"))
        return rows.join(first, "row", "left_semi")

    return with_others_aside(docs, first_rows)


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's 4-word SimHash and its near-duplicate group."""
    return near_duplicates(documents(spark, tables_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
