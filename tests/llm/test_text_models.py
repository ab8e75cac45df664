"""Language model, whitening and resampling against brute force; all rows are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import importance, multiset_hash, simhash, warc, whitening
from eventide.sources.tables import table_path

RNG = random.Random(3)
COMMON = ["the", "of", "river", "stone", "and", "walked", "slowly", "under", "light", "a"]
DOCS = "doc_id BIGINT, text STRING, n BIGINT, score STRING, row STRING, word STRING"


def sentence(n: int) -> str:
    return " ".join(RNG.choice(COMMON) if RNG.random() < 0.8 else "".join(RNG.choice("aeioulnrst") for _ in range(7)) for _ in range(n))


TEXTS = [None, "", " \n\t ", "one", "Ünï—ço∂e ☃ 𝔘", "The\tRIVER\nstone", sentence(9000), "x" * 70_000, *[sentence(30)] * 3,
         *(sentence(60) for _ in range(60))]


@pytest.fixture(scope="module")
def texts(spark):
    """Nulls, copies, very long texts and words, repeated and null ids, and column names operators use."""
    ids = [None, 1, 1, *range(3, len(TEXTS))]
    return spark.createDataFrame([(i, t, 0, "s", "r", "w") for i, t in zip(ids, TEXTS)], DOCS)


def words_of(text: str | None) -> list[str]:
    return (text or "").encode().lower().decode().split()


def test_whitening_equals_an_eigendecomposition(spark):
    """More entries than the iteration's block, so that the filter has work to do."""
    rng = np.random.default_rng(4)
    values = np.floor(rng.standard_normal((400, 70)) * np.linspace(40, 5, 70)).astype(int) + 1_000_000
    vectors = spark.createDataFrame([(i % 390, v.tolist(), "x") for i, v in enumerate(values)],
                                    "vec_id BIGINT, values ARRAY<BIGINT>, whitened STRING")
    model = whitening.fit(vectors, 12)
    centred = values - values.mean(0)
    e, u = np.linalg.eigh(centred.T @ centred / len(values))
    e, u = e[::-1][:12], u[:, ::-1][:, :12]
    assert np.allclose(model.variances, e, rtol=1e-10) and model.totals == values.sum(0).tolist()
    assert np.allclose(np.abs((model.directions * u).sum(0)), 1, atol=1e-9) and model.identity_error < 1e-9
    assert np.allclose(model.explained, e / (centred ** 2).sum() * len(values))
    found = np.array([r["whitened"] for r in whitening.whitened(vectors, model).orderBy("values").collect()])
    there = (centred @ model.directions / np.sqrt(e))[np.lexsort(values.T[::-1])]
    assert np.allclose(found, there, atol=1e-9)


def test_whitened_embeddings_skip_unusable_rows(spark, tmp_path):
    rng = np.random.default_rng(1)
    good = rng.standard_normal((30, 5)).tolist()
    odd = [None, [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] + [0.0] * 4]
    rows = list(enumerate(good + good[:2] + odd))
    spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>").write.parquet(table_path(str(tmp_path), "embeddings"))
    got = whitening.whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(got) == 32 * 5 and {r["component"] for r in got} == {1, 2, 3, 4, 5} and {r["n"] for r in got} == {32}
    x = np.floor(np.array(good + good[:2], np.float32).astype(float) * 64).astype(int)
    deviation = ((32 * x - x.sum(0)) ** 2).sum(1)
    assert all(r["deviation"] == deviation[r["vec_id"]] for r in got)


@pytest.mark.parametrize("rows", [[], [(1, [0.5, 1.0])] * 3], ids=["none", "equal"])
def test_whitening_without_variance(spark, tmp_path, rows):
    spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>").write.parquet(table_path(str(tmp_path), "embeddings"))
    assert whitening.whitened_embeddings(spark, str(tmp_path)).count() == 0


def drawn_by_hand(docs: list[tuple], target: list[str], percent: int, least: int) -> list[tuple]:
    def features(text):
        words = importance.WORD.findall((text or "").encode().lower())
        return len(words), [zlib.crc32(f) % 10_000 for f in words + [a + b" " + b for a, b in zip(words, words[1:])]]

    found = [(i, *features(t)) for i, t in docs]
    corpus = Counter(b for _, _, buckets in found for b in buckets)
    aim = Counter(b for t in target for b in features(t)[1])
    s, t = corpus.total() + 10_000, aim.total() + 10_000
    gain = {b: math.floor(1000 * math.log((aim[b] + 1) * s / ((corpus[b] + 1) * t))) for b in corpus}
    rows = []
    for i, n, buckets in found:
        weight = sum(gain[b] for b in buckets) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), n))
    able = sorted((r for r in rows if r[4] >= least), key=lambda r: (-r[3], r[0] is not None, r[0]))
    ranks = {id(r): k + 1 for k, r in enumerate(able[:len(able) * percent // 100])}
    return sorted([(*r[:4], ranks.get(id(r))) for r in rows], key=str)


@pytest.mark.parametrize("percent,least", [(25, 20), (100, 0), (0, 20)])
def test_resampling_equals_a_full_sort(spark, texts, monkeypatch, percent, least):
    monkeypatch.setattr(importance, "FEW_KEYS", 3)  # medians have to discard most keys
    target = ["the river walked", None, sentence(50)]
    got = importance.resampled(texts, spark.createDataFrame([(t,) for t in target], "text STRING"), percent, least)
    assert sorted(map(tuple, got.collect()), key=str) == drawn_by_hand([(r[0], r[1]) for r in texts.collect()], target, percent, least)


def test_resampling_draws_repeated_rows_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(importance, "FEW_KEYS", 1)
    docs = spark.createDataFrame([(7, sentence(1) + " word" * 30)] * 9, "doc_id BIGINT, text STRING").limit(9)
    ranks = [r["rank"] for r in importance.resampled(docs, docs.select("text"), percent=50).collect()]
    assert sorted(r for r in ranks if r) == [1, 2, 3, 4] and len(ranks) == 9
    assert importance.resampled(docs.limit(0), docs.select("text")).count() == 0


def vectors_of(spark, *texts: str) -> list[list[int]]:
    pieces = spark.createDataFrame(list(enumerate(texts)), "id INT, text STRING").select(
        "id", multiset_hash.passages("text").alias("place", "passage"))
    sums = multiset_hash.vector_sums("passage")
    return [list(r)[1:] for r in pieces.groupBy("id").agg(*sums).orderBy("id").collect()]


def test_fingerprints_take_additions_and_deletions(spark):
    a, b, both = vectors_of(spark, "a line\nand more,", " of it", "a line\nand more, of it")
    row = spark.createDataFrame([(a, b, both)], "a ARRAY<BIGINT>, b ARRAY<BIGINT>, both ARRAY<BIGINT>")
    assert row.select(multiset_hash.added("a", "b") == F.col("both"), multiset_hash.added("both", "b", -1) == F.col("a")).first() == (True, True)


def test_fingerprint_of_millions_of_line_breaks(spark):
    docs = spark.createDataFrame([(1, "x"), (2, "y")], "doc_id BIGINT, text STRING").withColumn(
        "text", F.when(F.col("doc_id") == 1, F.repeat(F.lit("\n"), F.lit(9_000_000))).otherwise(F.col("text")))
    rows = {r["doc_id"]: r for r in multiset_hash.edited_likeness(docs).collect()}
    assert rows[1]["n_chars"] == 9_000_000 and rows[1]["fingerprint"] != rows[2]["fingerprint"]


def test_pipeline_stages_keep_columns_of_any_name(spark):
    import corpus_pipeline

    names = ["spans", "text_id", "kept", "n_bytes", "n_removed", "n_spans", "_row_id", "row", "others", "bits"]
    shared = sentence(80)
    rows = [(i, f"{sentence(40)} {shared} {sentence(40)}", *(f"{n}{i}" for n in names)) for i in range(4)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *names])
    distinct = simhash.one_of_each(docs)
    assert distinct.columns == docs.columns and sorted(map(tuple, distinct.collect())) == rows
    cut = corpus_pipeline.without_repeated_passages(spark, docs, "")
    assert cut.columns == docs.columns
    for before, after in zip(rows, sorted(map(tuple, cut.collect()))):
        assert after[2:] == before[2:] and len(after[1]) < len(before[1])


def test_archives_are_cut_at_a_set_size(monkeypatch):
    monkeypatch.setattr(warc, "SAMPLE_BYTES", 10_000)
    pages = [warc.record(f"urn:{i}", "http://a/", RNG.randbytes(5000), None) for i in range(40)]
    cut = list(warc.archives(iter(pages), size=70_000))
    assert len(cut) > 2 and all(len(a) < 80_000 for a in cut)
    assert [r[0] for a in cut for r in warc.records_in(a)] == [f"urn:{i}" for i in range(40)]
    assert list(warc.archives(iter([]))) == []
