"""A quality score from an additive model with pairwise interactions.

Each measure of a text is cut into bins and adds the value its lookup table has
for the bin; a few pairs of measures add values from two-way tables. Boosting
fits the tables in turns: every step grows a shallow tree on one measure (or
pair) for what is left to explain and adds its leaves to the table. Scoring is
a sum of table look-ups over whole Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructType

from eventide.llm.common import documents, few_rows, saved, worker_model
from eventide.sources.tables import read_table

MAX_TRAINING_ROWS = 200_000  # expected size of the sample that reaches the driver
BINS, PAIR_BINS, PAIRS, TURNS, RATE = 32, 8, 6, 60, 0.2

MEASURES = ["length", "word_length", "upper", "digits", "symbols", "exclaimed", "bars", "stops", "lines",
            "beyond_ascii", "other_words", "repeated_lines", "byte_entropy"]


def measure(text: bytes) -> list[float]:
    """The ``MEASURES`` of a whole text; all are defined for an empty one."""
    n = max(len(text), 1)
    count = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words, lines = text.split(), text.split(b"\n")
    share = count[count > 0] / n

    def of(letters: bytes) -> float:
        return float(count[list(letters)].sum()) / n

    return [np.log1p(len(text)), sum(map(len, words)) / max(len(words), 1), float(count[65:91].sum()) / n,
            float(count[48:58].sum()) / n, of(b"#$%&*+<=>@\\^_`{}~/"), of(b"!"), of(b"|"), of(b".,;:?"), of(b"\n"),
            float(count[128:].sum()) / n, len(set(words)) / max(len(words), 1), 1 - len(set(lines)) / len(lines),
            float(-(share * np.log2(share)).sum())]


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the measures of its text; a null text counts as empty."""
    schema = StructType([docs.schema["doc_id"]])
    for name in MEASURES:
        schema = schema.add(name, DoubleType())
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_model.cache_clear()
        for batch in few_rows(batches):
            found = np.array([measure(t.as_py() or b"") for t in batch.column("text").cast(pa.binary())])
            columns = found.reshape(-1, len(MEASURES)).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], schema=arrow)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def leaves(gain: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """A tree over ordered bins: each bin's value after ``depth`` best cuts a side."""
    total, mass = gain.sum(), weight.sum()
    if depth and len(gain) > 1:
        left, left_mass = np.cumsum(gain)[:-1], np.cumsum(weight)[:-1]
        worth = left ** 2 / (left_mass + 1) + (total - left) ** 2 / (mass - left_mass + 1)
        cut = int(worth.argmax()) + 1
        if worth[cut - 1] > total ** 2 / (mass + 1) + 1e-9:
            return np.concatenate([leaves(gain[:cut], weight[:cut], depth - 1), leaves(gain[cut:], weight[cut:], depth - 1)])
    return np.full(len(gain), total / (mass + 1))


def crossed_leaves(gain: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree that cuts the first axis once and each side once along the second."""
    side = leaves(gain.sum(1), weight.sum(1), 1)
    out = np.empty_like(gain)
    for value in np.unique(side):
        rows = side == value
        out[rows] = leaves(gain[rows].sum(0), weight[rows].sum(0), 1)
    return out


@dataclass
class AdditiveModel:
    edges: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def binned(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, rows[:, i], side="right") for i, e in enumerate(self.edges)], axis=1)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The chance that each row is labelled 1."""
        bins = self.binned(rows)
        total = np.full(len(rows), self.base)
        for i, table in enumerate(self.tables):
            total += table[bins[:, i]]
        for (i, j), table in self.pairs.items():
            total += table[bins[:, i] * PAIR_BINS // BINS, bins[:, j] * PAIR_BINS // BINS]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(rows: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit on measures and 0/1 labels. With one class or no row, scores are constant."""
    prior = (labels.sum() + 1) / (len(labels) + 2)
    cuts = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.unique(np.quantile(column, cuts)) if len(rows) else np.empty(0) for column in rows.T]
    model = AdditiveModel(edges, float(np.log(prior / (1 - prior))), [np.zeros(BINS) for _ in edges], {})
    if len(np.unique(labels)) < 2:
        return model
    bins = model.binned(rows)
    total = np.full(len(rows), model.base)

    def left(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return (np.bincount(cells, labels - chance, size), np.bincount(cells, chance * (1 - chance), size))

    for _ in range(TURNS):
        for i, table in enumerate(model.tables):
            step = RATE * leaves(*left(bins[:, i], BINS), depth=2)
            table += step
            total += step[bins[:, i]]
    coarse = bins * PAIR_BINS // BINS
    shape = (PAIR_BINS, PAIR_BINS)
    cells = {(i, j): coarse[:, i] * PAIR_BINS + coarse[:, j] for i, j in combinations(range(len(edges)), 2)}

    def promise(pair: tuple[int, int]) -> float:
        gain, weight = left(cells[pair], PAIR_BINS ** 2)
        return float((crossed_leaves(gain.reshape(shape), weight.reshape(shape)).ravel() * gain).sum())

    for pair in sorted(cells, key=promise, reverse=True)[:PAIRS]:
        model.pairs[pair] = np.zeros(shape)
    for _ in range(TURNS // 2):
        for pair, table in model.pairs.items():
            gain, weight = left(cells[pair], PAIR_BINS ** 2)
            step = RATE * crossed_leaves(gain.reshape(shape), weight.reshape(shape))
            table += step
            total += step.ravel()[cells[pair]]
    return model


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept from training."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 3 == 1


def learnt(table: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> AdditiveModel:
    """The model for a table of measures and ``labels`` (doc_id, quality).

    Rows with a null quality and held-out rows teach nothing. If more than
    ``max_rows`` labelled rows are left, a sample by hash of about that size
    trains the model.
    """
    taught = table.join(labels.where("quality IS NOT NULL").select("doc_id", "quality"), "doc_id").where(~held_out())
    keep = min(1.0, max_rows / max(taught.count(), 1))
    sample = taught.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(keep * 1_000_000)).toPandas()
    sample = sample.sort_values([*MEASURES, "quality"])  # the same tables, whichever order rows arrive in
    return fit(sample[MEASURES].to_numpy(float), sample["quality"].to_numpy(float))


def scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score`` of every document; empty and null texts are scored too."""
    table = saved(measured(docs), "text_measures")
    model = learnt(table, labels)
    schema = StructType([docs.schema["doc_id"]]).add("score", DoubleType())
    arrow = to_arrow_schema(schema)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.stack([batch.column(name).to_numpy() for name in MEASURES], axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(rows))], schema=arrow)

    return table.mapInArrow(score, schema)


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns kept, whose texts score ``least`` or more."""
    model = learnt(saved(measured(docs), "text_measures"), labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_model.cache_clear()
        for batch in few_rows(batches):
            texts = batch.column("text").cast(pa.binary())
            rows = np.array([measure(t.as_py() or b"") for t in texts]).reshape(-1, len(MEASURES))
            yield batch.filter(pa.array(model.scores(rows) >= least))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, learnt from two thirds of the labels."""
    scores = scored(documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
