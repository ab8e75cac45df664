"""Exact top-k inner products by vectors grouped by length.

Vectors are sorted by length and cut into buckets. For a query whose k-th best
score so far is s, a bucket whose longest vector has length l can only help with
vectors at a cosine of s / (|query| l) or more: above 1 the bucket is skipped,
a high threshold leaves a narrow range of the query's strongest coordinate, and
a low one only cuts the shorter vectors. What is left is verified by products.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.common import saved, with_position
from eventide.sources.tables import read_table

BUCKET = 1024            # vectors of similar length
GROUP = 32 * BUCKET      # vectors in a task; with QUERIES they bound its memory
QUERIES = 8192
SLACK = 1 - 1e-9         # keeps rounding from pruning a tie

FOUND = "dims int, query_row long, query_id long, vec_id long, score long"


def coordinate_range(unit: np.ndarray, axis: int, cosine: float) -> tuple[float, float]:
    """Where a unit vector within ``cosine`` of ``unit`` can lie on ``axis``."""
    reach = np.sqrt(max(0.0, 1 - cosine ** 2) * max(0.0, 1 - unit[axis] ** 2))
    return (-1.0 if unit[axis] <= -cosine else unit[axis] * cosine - reach,
            1.0 if unit[axis] >= cosine else unit[axis] * cosine + reach)


def search(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, row numbers and scores of its k best among ``vectors``."""
    data, ask = np.stack(vectors["values"]), np.stack(queries["values"])
    peak = float(np.abs(data).max(initial=0)) * float(np.abs(ask).max(initial=0)) * data.shape[1]
    if peak < 2 ** 53:  # float products of such whole numbers are exact, and faster
        data, ask = data.astype(float), ask.astype(float)
    length, asked = np.sqrt((data.astype(float) ** 2).sum(1)), np.sqrt((ask.astype(float) ** 2).sum(1))
    ids, rows = vectors["vec_id"].to_numpy(), vectors["row"].to_numpy()
    own = queries["row"].to_numpy()
    floor = queries["floor"].to_numpy(float, na_value=-np.inf)
    best = [(np.empty(0, np.int64), np.empty(0, ask.dtype)) for _ in own]
    for start in range(0, len(data), BUCKET):
        part, long = data[start:start + BUCKET], length[start:start + BUCKET]
        unit = part / np.maximum(long, 1e-300)[:, None]
        scale = asked * long.max()
        cosine = np.where(floor > 0, floor * SLACK / np.maximum(scale, 1e-300), -1.0)
        wanted = np.flatnonzero(cosine <= 1)
        narrow = cosine[wanted] > 0.5
        products = part @ ask[wanted[~narrow]].T
        for q, scores in [*zip(wanted[~narrow], products.T), *((q, None) for q in wanted[narrow])]:
            if scores is None:
                direction = ask[q] / asked[q]
                axis = int(np.abs(direction).argmax())
                low, high = coordinate_range(direction, axis, cosine[q])
                fits = np.flatnonzero((unit[:, axis] >= low - 1e-9) & (unit[:, axis] <= high + 1e-9)
                                      & (long * asked[q] >= floor[q] * SLACK))
                scores = part[fits] @ ask[q]
            else:
                fits = np.arange(len(part))
            good = (scores >= floor[q]) & (rows[start + fits] != own[q])
            place = np.concatenate([best[q][0], start + fits[good]])
            score = np.concatenate([best[q][1], scores[good]])
            if len(score) > k:
                keep = np.flatnonzero(score >= np.partition(score, -k)[-k])
                keep = keep[np.lexsort([ids[place[keep]], -score[keep]])][:k]
                place, score = place[keep], score[keep]
                floor[q] = max(floor[q], score.min())
            best[q] = place, score
    return best


def best_in_groups(vectors: DataFrame, queries: DataFrame, k: int, groups: DataFrame) -> DataFrame:
    """The k best of each group of vectors for each query, in blocks of queries.

    A group and a block meet only if their longest vectors can reach the floor
    of a query in the block.
    """
    blocks = queries.groupBy("dims", "block").agg(F.max("length").alias("asked"), F.min(F.coalesce("floor", F.lit(float("-inf")))).alias("least"))
    pairs = saved(groups.join(blocks, "dims").where("longest * asked * 1.000001 >= least")
                  .select("dims", "group", "block"), "topk_pairs")
    left = vectors.join(pairs, ["dims", "group"]).groupBy("dims", "group", "block")
    right = queries.join(pairs.toDF(*pairs.columns), ["dims", "block"]).groupBy("dims", "group", "block")

    def find(key: tuple, some: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if some.empty or asked.empty:
            return pd.DataFrame({"dims": [], "query_row": [], "query_id": [], "vec_id": [], "score": []})
        some = some.sort_values("place")
        found = search(some, asked, k)
        counts = [len(place) for place, _ in found]
        return pd.DataFrame({
            "dims": key[0], "query_row": np.repeat(asked["row"].to_numpy(), counts),
            "query_id": np.repeat(asked["vec_id"].to_numpy(), counts),
            "vec_id": some["vec_id"].to_numpy()[np.concatenate([place for place, _ in found])],
            "score": np.concatenate([score for _, score in found]).astype(np.int64)})

    return left.cogroup(right).applyInPandas(find, FOUND)


def top_k(vectors: DataFrame, is_query: str, k: int) -> DataFrame:
    """The k rows with the largest inner product for every row that is a query.

    ``vectors`` has ``vec_id`` and ``values`` (whole numbers). Returns ``query_id,
    rank, vec_id, score``; ties go to the smaller ``vec_id``. A row is never its
    own result, but another row with its id may be. Only vectors of one dimension
    are compared. Rows with a null id or null values take no part.
    """
    order = Window.partitionBy("dims", "query_row").orderBy(F.desc("score"), "vec_id")
    usable = vectors.select("vec_id", "values").dropna().select(
        "*", F.size("values").alias("dims"), F.monotonically_increasing_id().alias("row"),
        F.sqrt(F.aggregate("values", F.lit(0.0), lambda t, x: t + x.cast("double") * x)).alias("length"))
    placed = saved(with_position(usable, [F.desc("length"), F.asc("row")], "place", "topk_lengths")
                   .withColumn("group", F.expr(f"place div {GROUP}")), "topk_groups")
    groups = saved(placed.groupBy("dims", "group").agg(F.max("length").alias("longest")), "topk_sizes")
    asked = placed.where(is_query)
    blocks = max(1, -(-asked.count() // QUERIES))
    asked = saved(asked.select("*", F.expr(f"pmod(xxhash64(row), {blocks})").alias("block"),
                               F.lit(None).cast("double").alias("floor")).drop("place", "group"), "topk_queries")
    # The longest vectors go first: their k-th best scores are floors for the rest.
    first = saved(best_in_groups(placed, asked, k, groups.where("group = 0")), "topk_first")
    floors = first.groupBy("query_row").agg(F.count("*").alias("n"), F.min("score").alias("floor")) \
        .where(F.col("n") == k).select(F.col("query_row").alias("row"), F.col("floor").cast("double"))
    rest = best_in_groups(placed, asked.drop("floor").join(floors, "row", "left"), k, groups.where("group > 0"))
    ranked = first.unionByName(rest).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best scoring vectors for every 50th embedding, in steps of 1/256."""
    vectors = read_table(spark, tables_dir, "embeddings")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return top_k(vectors.where(finite).select("vec_id", scaled.alias("values")), "vec_id % 50 = 0", k=5)
