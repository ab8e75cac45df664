"""Byte strings of a given length that occur twice anywhere in a corpus.

Prefix doubling ranks text positions by strings of growing length and drops a
position as soon as it is unique. Ranks are polynomial hashes here, which any
task can compute from prefix sums, so a round only sorts them, and it sorts
samples: of every window of text, the string of the round's length with the
smallest hash, which equal windows choose alike. Neighbouring windows with one
choice form a run. In each round Spark sorts the runs by that string's rank and
by the rank of their whole content:

* a run whose string is unique has no repeated window and drops out;
* a run whose whole content recurs is repeated from end to end;
* the rest go on to the next round, one of each content, with longer strings.

The last round's strings are the windows themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructType

from eventide.llm.common import documents, few_rows, saved, with_row_id, worker_model

LENGTH = 200
_random = np.random.default_rng(2024)
LETTERS = _random.integers(0, 2**64, 256, np.uint64)
BASE = int(_random.integers(0, 2**62)) * 2 + 1
OTHER_LETTERS = _random.integers(0, 2**64, 256, np.uint64)  # for a second, independent hash
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((BASE, pow(BASE, -1, 2**64))):
            _powers[i] = np.cumprod(np.r_[np.uint64(1), np.full(2 * n, base, np.uint64)], dtype=np.uint64)
    return _powers[0], _powers[1]


def prefix_sums(text: bytes, values: np.ndarray = LETTERS) -> np.ndarray:
    letters = values[np.frombuffer(text, np.uint8)]
    return np.r_[np.uint64(0), np.cumsum(letters * powers(len(text))[0][:len(letters)], dtype=np.uint64)]


def ranks(sums: np.ndarray, start: np.ndarray | slice, stop: np.ndarray | slice) -> np.ndarray:
    """Hashes of the strings from ``start`` to ``stop``, wherever they stand."""
    first = sums[start]
    inverse = powers(len(sums))[1]
    return (sums[stop] - first) * (inverse[start] if isinstance(start, np.ndarray) else inverse[:len(first)])


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours, from running minima of blocks."""
    n = len(x)
    blocks = np.full((-(-n // width) + 1, width), np.iinfo(x.dtype).max, x.dtype)
    blocks.ravel()[:n] = x
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def runs(text: bytes, length: int, ranked: int, within: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Runs of windows of ``length`` bytes that choose one string of ``ranked`` bytes.

    ``within`` numbers the windows to look at; runs do not cross its numbers and
    0 is left out. Returns first window, number of windows, the string's rank, the
    content's rank, and whether the string recurs within a run, which may then
    repeat itself.
    """
    width = length - ranked + 1
    sums = prefix_sums(text)
    hashes = mixed(ranks(sums, slice(0, len(text) - ranked + 1), slice(ranked, None)))
    chosen = sliding_min(hashes, width)
    change = np.ones(len(chosen), bool)
    if width > 1:
        change[1:] = chosen[1:] != chosen[:-1]
    if within is not None:
        change[1:] |= within[1:] != within[:-1]
    start = np.flatnonzero(change)
    count = np.diff(np.r_[start, len(chosen)])
    loops = np.zeros(len(start), bool)
    if width > 1:
        content = mixed(ranks(sums, start, start + count + length - 1)) ^ count.astype(np.uint64)
        # A position is chosen if the largest minimum of the windows over it is its own hash.
        edge = np.zeros(width - 1, np.uint64)
        places = np.flatnonzero(~sliding_min(~np.r_[edge, chosen, edge], width) == hashes)
        again = places[1:][hashes[places[1:]] == hashes[places[:-1]]]
        for near in (again - width + 1, again):
            loops[np.searchsorted(start, np.clip(near, 0, len(chosen) - 1), side="right") - 1] = True
    else:
        # A second hash of the whole window makes ranks of single windows 128 bits wide.
        content = ranks(prefix_sums(text, OTHER_LETTERS), start, start + length)
    found = start, count, chosen[start], content, loops
    return found if within is None else tuple(x[within[start] > 0] for x in found)


def ranked_runs(texts: DataFrame, length: int, ranked: int) -> DataFrame:
    """The runs of every text: ``text_id, start, count, wanted, string, content, loops``.

    With a column ``open`` (runs of the round before) only their windows count;
    ``wanted`` is false for runs that only serve to be compared with.
    """
    schema = StructType([texts.schema["text_id"]]).add("start", IntegerType()).add("count", IntegerType()) \
        .add("wanted", "boolean").add("string", LongType()).add("content", LongType()).add("loops", "boolean")
    arrow = to_arrow_schema(schema)
    later = "open" in texts.columns

    def runs_of(text: bytes, listed: pa.ListScalar | None) -> tuple[np.ndarray, ...]:
        if listed is None:
            start, count, *found = runs(text, length, ranked)
            return start, count, np.ones(len(start), bool), *found
        first, windows, wanted = (listed.values.field(i).to_numpy(zero_copy_only=False) for i in range(3))
        within = np.zeros(len(text) - length + 1, np.int32)
        at = np.repeat(first - np.r_[0, np.cumsum(windows)[:-1]], windows) + np.arange(windows.sum())
        within[at] = np.repeat(np.arange(1, len(first) + 1), windows)
        start, count, *found = runs(text, length, ranked, within)
        return start, count, wanted[within[start] - 1], *found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_model.cache_clear()
        for batch in few_rows(batches):
            rows, found = [], []
            for row, text in enumerate(batch.column("text").cast(pa.binary())):
                if len(text.as_buffer() or b"") >= length:
                    found.append(runs_of(text.as_py(), batch.column("open")[row] if later else None))
                    rows.append(np.full(len(found[-1][0]), row))
            if found:
                start, count, wanted, string, content, loops = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("text_id").take(pa.array(np.concatenate(rows))), pa.array(start.astype(np.int32)),
                     pa.array(count.astype(np.int32)), pa.array(wanted), pa.array(string.view(np.int64)),
                     pa.array(content.view(np.int64)), pa.array(loops)], schema=arrow)

    return texts.mapInArrow(run, schema)


def repeated_windows(texts: DataFrame, length: int) -> DataFrame:
    """``text_id, start, count``: windows of ``length`` bytes that start elsewhere too."""
    same_string = Window.partitionBy("string")
    in_order = same_string.orderBy("content")
    found, asked = [], texts
    for ranked in ((length + 1) // 2, length - length // 8, length):
        sorted_runs = ranked_runs(asked, length, ranked).select(
            "text_id", "start", "count", "wanted", "loops",
            F.lag("content").over(in_order).eqNullSafe(F.col("content")).alias("seen"),
            F.lead("content").over(in_order).eqNullSafe(F.col("content")).alias("again"),
            (F.min("content").over(same_string) != F.max("content").over(same_string)).alias("differs"))
        judged = sorted_runs.select("text_id", "start", "count", "wanted", (F.col("seen") | F.col("again")).alias("whole"),
                                    (~F.col("seen") & (F.col("differs") | F.col("loops"))).alias("open"))
        if ranked < length:
            judged = saved(judged.where("whole AND wanted OR open"), "repeated_runs")
            still_open = judged.where("open").groupBy("text_id").agg(
                F.collect_list(F.struct("start", "count", (F.col("wanted") & ~F.col("whole")).alias("wanted"))).alias("open"))
            asked = texts.join(still_open, "text_id").select("text_id", "text", "open")
        found.append(judged.where("whole AND wanted").select("text_id", "start", "count"))
    return found[0].unionByName(found[1]).unionByName(found[2])


def without_repeats(docs: DataFrame, length: int = LENGTH, as_text: bool = False) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that recurs.

    Adds ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``
    (maximal removed runs) to the columns of ``docs``, replacing columns of these
    names. A null text counts as empty; texts shorter than ``length`` stay whole.
    With ``as_text``, ``kept`` is a string without characters that a cut left
    incomplete.
    Rows are told apart by ``doc_id``; if ids repeat or are null, rows are numbered.
    """
    docs = with_row_id(docs.drop("kept", "n_bytes", "n_removed", "n_spans", "text_id", "spans"), "text_id")
    found = repeated_windows(docs.select("text_id", "text"), length)
    spans = found.groupBy("text_id").agg(F.collect_list(F.struct("start", "count")).alias("spans"))
    schema = StructType([*docs.drop("text_id").schema.fields]).add("kept", StringType() if as_text else BinaryType()).add("n_bytes", LongType()) \
        .add("n_removed", LongType()).add("n_spans", LongType())
    arrow = to_arrow_schema(schema)

    def cut(text: bytes, listed: pa.ListScalar) -> tuple[bytes, int, int, int]:
        if not listed.is_valid:
            return text, len(text), 0, 0
        start, count = (listed.values.field(i).to_numpy() for i in range(2))
        change = np.bincount(start, minlength=len(text) + 1) - np.bincount(start + count + length - 1, minlength=len(text) + 1)
        removed = np.cumsum(change)[:len(text)] > 0
        kept = np.frombuffer(text, np.uint8)[~removed].tobytes()
        return kept, len(text), int(removed.sum()), int((np.diff(np.r_[False, removed].astype(np.int8)) == 1).sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            texts = batch.column("text").cast(pa.binary())
            done = [cut(text.as_py() or b"", listed) for text, listed in zip(texts, batch.column("spans"))]
            if as_text:
                done = [(kept.decode("utf-8", "ignore"), *counts) for kept, *counts in done]
            if done:
                new = [pa.array(c, t) for c, t in zip(zip(*done), arrow.types[-4:])]
                yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in arrow.names[:-4]), *new], schema=arrow)

    return docs.join(spans, "text_id", "left").drop("text_id").mapInArrow(run, schema)


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without 200-byte strings that recur."""
    done = without_repeats(documents(spark, tables_dir).select("doc_id", "text"))
    return done.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
