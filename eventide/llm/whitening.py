"""Whitening of vectors by Chebyshev-filtered subspace iteration.

The leading directions of the covariance V are found without ever forming it:
a block Q of a few directions goes to the tasks, and each pass over the centred
vectors X brings back XᵀXQ / n. A Chebyshev polynomial of V, built from such
passes, damps all directions whose variance lies below the block's own; QR makes
the block orthonormal again and a small eigenproblem (Rayleigh-Ritz) turns it to
the eigenvectors. The iteration ends when every wanted pair is certified: when
|Vq - eq| is tiny beside the largest variance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from eventide.llm.common import saved
from eventide.sources.tables import read_table

DEGREE = 12          # passes of one filter
PROBES = 12          # passes that find the lower end of the variances
ROUNDS = 60          # filters before the iteration gives up
CERTAIN = 1e-13      # certified error of a pair, in parts of the largest variance
ACCEPTED = 1e-10     # what rounding may leave of it when further passes gain nothing
NO_VARIANCE = 1e-12  # directions with less, in parts of the largest variance, are left out

Product = Callable[[np.ndarray], np.ndarray]


@dataclass
class Whitening:
    """What was fitted: row count, sums per entry, and the components by falling variance."""

    count: int
    totals: list
    variances: np.ndarray    # eigenvalues of the covariance
    directions: np.ndarray   # one unit eigenvector per column
    explained: np.ndarray    # share of each component in the total variance
    identity_error: float    # largest entry of |covariance of the whitened rows - identity|

    def centre(self, values: np.ndarray) -> np.ndarray:
        """Rows minus their mean; the mean's whole part goes first, so no digits are lost."""
        whole = [t // self.count for t in self.totals]
        rest = [(t % self.count) / self.count for t in self.totals]
        return (values - np.array(whole)).astype(float) - np.array(rest, float)


def rows_of(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("values").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def summed(vectors: DataFrame, of_rows: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum over all batches of what ``of_rows`` makes of each: a small array.

    Every task adds up its own batches, so a task sends one row per cell.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            total = total + of_rows(rows_of(batch, size))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size), pa.int32()), pa.array(total.ravel())],
                                             names=["cell", "value"])

    cells = vectors.select("values").mapInArrow(add, "cell int, value double").groupBy("cell").agg(F.sum("value"))
    return np.array([value for _, value in sorted(cells.collect())])


def lower_end(product: Product, size: int, random: np.random.Generator) -> float:
    """About the smallest eigenvalue, from below, by a few Lanczos steps."""
    basis = [random.standard_normal(size)]
    basis[0] /= np.linalg.norm(basis[0])
    diagonal, beside = [], []
    for _ in range(min(PROBES, size)):
        step = product(basis[-1][:, None])[:, 0]
        diagonal.append(basis[-1] @ step)
        for _ in range(2):
            step = step - np.stack(basis, 1) @ (np.stack(basis) @ step)
        beside.append(np.linalg.norm(step))
        if beside[-1] <= 1e-12 * abs(diagonal[0]):
            break
        basis.append(step / beside[-1])
    values, vectors = np.linalg.eigh(np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1))
    return max(0.0, values[0] - beside[-1] * abs(vectors[-1, 0]))


def filtered(product: Product, block: np.ndarray, image: np.ndarray, low: float, cut: float, top: float) -> np.ndarray:
    """A Chebyshev polynomial of the covariance applied to ``block``.

    It stays within 1 between ``low`` and ``cut`` and grows fast above; scaling by
    its value at ``top`` keeps numbers in range. ``image`` is the block's first pass.
    """
    centre, half = (cut + low) / 2, (cut - low) / 2
    first = half / (top - centre)
    scale, before, now = first, block, (image - centre * block) * (first / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - scale)
        before, now = now, 2 * following / half * (product(now) - centre * now) - scale * following * before
        scale = following
    return now


def leading_pairs(product: Product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their eigenvectors."""
    random = np.random.default_rng(7)
    width = min(size, wanted + max(8, wanted // 2))
    low, least = lower_end(product, size, random), np.inf
    block = random.standard_normal((size, width))
    for _ in range(ROUNDS):
        block = np.linalg.qr(block)[0]
        image = product(block)
        inner = block.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        error = np.linalg.norm(image - block * values, axis=0)[:wanted].max() / max(values[0], 1e-300)
        if error <= CERTAIN or values[0] <= 0 or least <= ACCEPTED and error > least / 2:
            return values[:wanted], block[:, :wanted]
        least = min(least, error)
        cut = values[-1] if values[-1] > low else low + 1e-3 * (values[0] - low)
        if values[0] - cut <= 1e-12 * values[0]:  # all variances are alike: any directions will do
            return values[:wanted], block[:, :wanted]
        block = filtered(product, block, image, low, cut, values[0])
    raise ArithmeticError(f"components are certified to {least:.1e} only")


def fit(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Fit on column ``values`` (arrays of one length, whole or real numbers, without nulls).

    None if there are no rows. Fewer components are found if the vectors are shorter
    or vary in fewer directions. Sums of whole numbers are exact.
    """
    shape = vectors.agg(F.count("*"), F.min(F.size("values")), F.max(F.size("values"))).first()
    count, size = shape[0], shape[2]
    if not count:
        return None
    if shape[1] != size:
        raise ValueError(f"vectors have {shape[1]} to {size} entries; whitening needs one length")
    sums = vectors.select(F.posexplode("values").alias("entry", "x")).groupBy("entry").agg(F.sum("x"))
    found = Whitening(count, [total for _, total in sorted(sums.collect())], np.empty(0), np.empty((size, 0)), np.empty(0), 0.0)
    if not size:
        return found

    def product(block: np.ndarray) -> np.ndarray:
        def of_rows(values: np.ndarray) -> np.ndarray:
            centred = found.centre(values)
            return centred.T @ (centred @ block)
        return summed(vectors, of_rows, size).reshape(size, -1) / count

    total = summed(vectors, lambda values: np.array([(found.centre(values) ** 2).sum()]), size)[0] / count
    if total <= 0:
        return found
    values, directions = leading_pairs(product, size, min(components, size))
    some = values > NO_VARIANCE * values[0]
    values, directions = values[some], directions[:, some]
    scaled = directions / np.sqrt(values)
    error = float(np.abs(scaled.T @ product(scaled) - np.eye(len(values))).max())
    return Whitening(count, found.totals, values, directions, values / total, error)


def whitened(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id, values`` and ``whitened``: each row's components, of variance 1 and uncorrelated."""
    scaled = model.directions / np.sqrt(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.centre(rows_of(batch, len(model.totals))) @ scaled
            starts = pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32())
            column = pa.ListArray.from_arrays(starts, pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=["vec_id", "values", "whitened"])

    rows = vectors.select("vec_id", "values")
    return rows.mapInArrow(project, StructType([*rows.schema]).add("whitened", ArrayType(DoubleType())))


def whitened_embeddings(spark: SparkSession, tables_dir: str, components: int = 32) -> DataFrame:
    """Every usable embedding's whitened components, one row each.

    Entries are taken in steps of 1/64. Embeddings that are null or hold null or
    non-finite entries are left out; repeated rows count each time. ``deviation``,
    the squared distance from the mean times the squared row count, is exact and
    null where it exceeds 64 bits. Equal vectors only, or none, give no rows.
    """
    table = read_table(spark, tables_dir, "embeddings")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64) + 1_000_000)
    vectors = saved(table.where(finite).select("vec_id", steps.alias("values")), "whitening_vectors")
    model = fit(vectors, components)
    if model is None or not len(model.variances):
        return spark.createDataFrame([], StructType([table.schema["vec_id"]]).add("component", "integer").add("n", "long")
                                     .add("deviation", "long").add("whitened", "double").add("explained", "double")
                                     .add("identity_error", "double"))
    n = F.lit(model.count).cast("decimal(38,0)")
    apart = F.zip_with("values", F.lit(model.totals), lambda x, total: n * x - total)
    squares = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda sum_, x: (sum_ + x * x).cast("decimal(38,0)"))
    rows = whitened(vectors, model).withColumn("deviation", squares.try_cast("long")) \
        .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"),
                       "deviation", "whitened", F.get(F.lit([float(x) for x in model.explained]), "place").alias("explained"),
                       F.lit(model.identity_error).alias("identity_error"))
