"""Draw documents whose words resemble a target collection of texts.

Each document's features (words and runs of words) fall into buckets. A bucket's
gain says how much commoner it is in the target than in the corpus, and a document
weighs as much as its features gain on average. Noise on top of the weights makes
the highest scores a weighted draw without replacement.

The last key of the draw is found without sorting all keys: tasks report medians of
those that remain, the median of these, weighted by the keys each stands for, has a
guaranteed share of keys on either side, and one side is discarded.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from eventide.llm.common import documents, few_rows, saved, with_position, worker_model
from eventide.sources.tables import read_table

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BUCKETS = 10_000
LONGEST_RUN = 2     # words in a feature
FEW_KEYS = 10_000   # keys that the driver sorts itself


def features(text: bytes, buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> tuple[int, np.ndarray]:
    """How many words a text has, and the bucket of every feature, repeats included."""
    words = WORD.findall(text.lower())
    found = list(map(crc32, words))
    for length in range(2, longest + 1):
        found += map(crc32, map(b" ".join, zip(*(words[i:] for i in range(length)))))
    return len(words), (np.array(found, np.int64) % buckets).astype(np.int32)


def featured(texts: DataFrame) -> DataFrame:
    """``doc_id, words, buckets`` of every row; a null text has no words."""
    schema = StructType([texts.schema["doc_id"]]).add("words", "long").add("buckets", ArrayType(IntegerType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_model.cache_clear()
        for batch in few_rows(batches, 128):
            found = [features(t.as_py() or b"") for t in batch.column("text").cast(pa.binary())]
            starts = np.cumsum([0, *(len(b) for _, b in found)])
            lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(np.concatenate([b for _, b in found])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([w for w, _ in found], pa.int64()), lists],
                                             names=schema.names)

    return texts.select("doc_id", "text").mapInArrow(run, schema)


def bucket_counts(table: DataFrame) -> np.ndarray:
    """How many features each bucket holds over all rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten(), minlength=BUCKETS)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in table.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much commoner a bucket is in the target."""
    rest, aim = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([floor(1000 * log((t + 1) * rest / ((s + 1) * aim))) for s, t in zip(corpus.tolist(), target.tolist())])


def weighted(table: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, words, n_features, weight``: the floored mean gain, 0 without features."""
    schema = StructType([*table.select("doc_id", "words").schema]).add("n_features", "long").add("weight", "long")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            lists = batch.column("buckets")
            ends = np.concatenate([[0], np.cumsum(gains[lists.flatten()])])
            starts = np.concatenate([[0], np.cumsum(lists.value_lengths())])
            size = np.diff(starts)
            mean = np.diff(ends[starts]) // np.maximum(size, 1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("words"), pa.array(size), pa.array(mean)],
                                             names=schema.names)

    return table.mapInArrow(weigh, schema)


def middle(keys: np.ndarray, stands_for: np.ndarray) -> np.ndarray:
    """The weighted median of rows ``(first, second)``."""
    order = np.lexsort([keys[:, 1], keys[:, 0]])
    reached = np.cumsum(stands_for[order])
    return keys[order[np.searchsorted(reached, reached[-1] / 2)]]


def medians(keys: DataFrame) -> np.ndarray:
    """One row ``(first, second, count)`` per task with keys: the middle of its batches' medians."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, sizes = [], []
        for batch in batches:
            if batch.num_rows:
                found.append(middle(np.stack(batch.columns, 1), np.ones(batch.num_rows)))
                sizes.append(batch.num_rows)
        if found:
            first, second = middle(np.stack(found), np.array(sizes))
            yield pa.RecordBatch.from_pydict({"first": [first], "second": [second], "n": [sum(sizes)]})

    return np.array(keys.mapInArrow(find, "first long, second long, n long").collect(), np.int64).reshape(-1, 3)


def key_at(keys: DataFrame, place: int) -> tuple[int, int]:
    """The key at ``place`` (from 1) among the rising pairs of two whole-number columns."""
    keys = keys.toDF("first", "second")

    def before(key: np.ndarray, or_equal: bool = False) -> Column:
        first, second = map(int, key)
        inside = F.col("second") <= second if or_equal else F.col("second") < second
        return (F.col("first") < first) | ((F.col("first") == first) & inside)

    while True:
        found = medians(keys)
        if found[:, 2].sum() <= FEW_KEYS:
            return tuple(sorted(map(tuple, keys.collect()))[place - 1])
        pivot = middle(found[:, :2], found[:, 2])
        less, up_to = keys.agg(F.count_if(before(pivot)), F.count_if(before(pivot, or_equal=True))).first()
        if less < place <= up_to:
            return tuple(map(int, pivot))
        if place <= less:
            keys = keys.where(before(pivot))
        else:
            keys, place = keys.where(~before(pivot, or_equal=True)), place - up_to


def resampled(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Rank the drawn ``percent`` of the documents with ``least_words`` words or more.

    ``docs`` has ``doc_id`` (a whole number) and ``text``, ``target`` has ``text``.
    Returns ``doc_id, n_features, weight, score, rank`` of every row; ``rank`` is null
    for documents that are not drawn. Ties go to the smaller id, a null id comes
    first, and rows that share an id are drawn one by one. Null texts are empty.
    """
    table = saved(featured(docs), "importance_features")
    gains = bucket_gains(bucket_counts(table), bucket_counts(featured(target.select(F.lit(0).alias("doc_id"), "text"))))
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    chance = (noise.cast("double") + 0.5) / 2 ** 32
    scored = saved(weighted(table, gains).select(
        "*", (F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))).alias("score")), "importance_scores")
    eligible = F.col("words") >= least_words
    drawn = scored.where(eligible).count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not drawn:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    place = [-F.col("score"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))]
    first, second = key_at(scored.where(eligible).select(*place), drawn)
    best = eligible & ((place[0] < first) | ((place[0] == first) & (place[1] <= second)))
    ranked = with_position(scored.where(best), place, "place", "importance_winners")
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)  # rows equal to the last key may exceed the draw
    return ranked.select(*columns, rank.alias("rank")).unionByName(
        scored.where(~best).select(*columns, F.lit(None).cast("long").alias("rank")))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of all documents, drawn for their likeness to the ``benchmark`` texts."""
    return resampled(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
