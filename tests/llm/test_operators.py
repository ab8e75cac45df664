"""Operators over texts and vectors against brute force; all rows are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from eventide.llm import multiset_hash, packing, quality, repeats, sentencepiece_ids, sharding, simhash, topk, warc
from eventide.llm.word_bpe import WordIds

DOCS = "doc_id BIGINT, text STRING, source STRING, shard STRING"
RNG = random.Random(5)


def words(n: int) -> str:
    return " ".join("".join(RNG.choice("abcdefghij") for _ in range(6)) for _ in range(n))


SHARED = words(60)
TEXTS = [None, "", " \n\t ", "one", "one", "Ünï—ço∂e ☃ 𝔘 <|endoftext|>", words(9000), words(80) + " " + SHARED,
         SHARED + " " + words(90), "a" * 900, words(100), *[words(40)] * 3]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with nulls, copies, a very long one, a null id and a column name operators use."""
    rows = [(i if i else None, t, "hot" if i % 3 else None, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_packing_places_every_token_once(docs, empty):
    path = tokenizer("word_bpe_49k.json")
    rows = packing.packed_documents(docs, path, capacity=256).collect()
    library = Tokenizer.from_file(path)
    sizes = [len(library.encode(t or "", add_special_tokens=False).ids) + 1 for t in TEXTS]
    assert sum(r["length"] for r in rows) == sum(sizes)
    by_sequence = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert r["offset"] == by_sequence.get(r["sequence_id"], 0)
        by_sequence[r["sequence_id"]] = r["offset"] + r["length"]
    lengths = np.array([r["length"] for r in rows])
    assert max(by_sequence.values()) <= 256
    assert packing.sequences_needed(lengths, 256) <= len(by_sequence) <= len(packing.best_fit(lengths, 256)[2])
    assert packing.packed_documents(empty, path).count() == 0


def test_groups_exchange_pieces_until_the_bound(spark):
    lengths = [RNG.choice([5, 20, 35, 60]) for _ in range(400)]
    rows = spark.createDataFrame([(n, "x") for n in lengths], "length BIGINT, offset STRING")
    packed = packing.pack(rows, capacity=100, group_pieces=50).collect()
    assert sorted(r["length"] for r in packed) == sorted(lengths)
    used, alone = len({r["sequence_id"] for r in packed}), len(packing.best_fit(np.array(lengths), 100)[2])
    assert packing.sequences_needed(np.array(lengths), 100) <= alone <= used <= alone + 3


def test_bound_holds_where_pieces_cannot_share():
    assert packing.sequences_needed(np.array([60] * 7), 100) == 7
    assert packing.sequences_needed(np.array([34] * 6), 100) == 3


def test_word_ids_equal_the_library():
    ours = WordIds(tokenizer("word_bpe_49k.json"))
    odd = ["It's  x\x1cy", "ΑΣ İ", "é é", "don't 123 ½", "a b", "###!! <|startoftext|>x"]
    for text in [t or "" for t in TEXTS] + odd:
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == ours.tokenizer.encode(text, add_special_tokens=False).ids


def test_sentencepiece_round_trip(docs, empty):
    path = tokenizer("piece_bpe_32k.model")
    back = sentencepiece_ids.decoded(sentencepiece_ids.encoded(docs, path), path).collect()
    assert sorted(r["decoded"] for r in back) == sorted(t or "" for t in TEXTS) and all(r["parity"] for r in back)
    assert sentencepiece_ids.encoded(empty, path).count() == 0


def test_units_of_texts_give_the_ids_of_the_library():
    path = tokenizer("piece_bpe_32k.model")
    ours, theirs = sentencepiece_ids.Words(path), SentencePieceProcessor(model_file=path)
    parts = ["a", "the", "ing", "é", "☃", "𝔘", "▁", " ", "   ", "\n", "\t", "\r", "\x00", ".", ",", "_", "_{", "²", "1", "</s>"]
    pick = random.Random(3)
    for _ in range(3000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 12)))
        units = ours.split(text)
        ours.learn(set(units))
        assert np.frombuffer(b"".join(ours[u] for u in units), "<i4").tolist() == theirs.encode(text), repr(text)
    assert not ours.differing


def test_shards_have_equal_rows_and_mixture(docs, empty, spark):
    rows = spark.createDataFrame([(i % 90, "big" if i % 3 else f"s{i % 9}") for i in range(900)], "doc_id BIGINT, source STRING")
    placed = sharding.interleaved_shards(rows, "source", "doc_id", 8).collect()
    assert sorted(Counter(r["shard"] for r in placed).values()) == [112] * 4 + [113] * 4
    assert {r["slot"] for r in placed if r["shard"] == 3} == set(range(Counter(r["shard"] for r in placed)[3]))
    big = Counter(r["shard"] for r in placed if r["source"] == "big")
    assert max(big.values()) - min(big.values()) <= 2
    assert sharding.interleaved_shards(docs, "source", "doc_id", 4).count() == len(TEXTS)
    assert sharding.interleaved_shards(empty, "source", "doc_id", 4).count() == 0


def test_quality_model_learns_and_scores_odd_rows(docs, empty, spark):
    good = [(i, words(30) + ".") for i in range(300)]
    bad = [(i, words(30).upper().replace(" ", "!! ")) for i in range(300, 600)]
    table = spark.createDataFrame(good + bad, "doc_id BIGINT, text STRING")
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(600)] + [(5000, None)], "doc_id BIGINT, quality INT")
    scores = {r["doc_id"]: r["score"] for r in quality.scored(table, labels).collect()}
    assert all((score >= 0.5) == (i < 300) for i, score in scores.items())
    assert all(0 <= r["score"] <= 1 for r in quality.scored(docs, labels).collect())
    assert quality.scored(empty, labels).count() == 0


def test_simhash_groups_equal_brute_force(docs, empty):
    prints = [simhash.fingerprint((t or "").encode()) for t in TEXTS]
    assert prints[0] == prints[1] == prints[2] == 0 and prints[3] == xxhash.xxh64_intdigest(b"one", 42)
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    for i, a in enumerate(prints[1:], 1):
        alike = {j for j, b in enumerate(prints) if j and (a ^ b).bit_count() <= 4}
        assert found[i] == min(alike)
    assert simhash.one_of_each(docs).count() == len({p for p in prints})
    assert simhash.near_duplicates(empty).count() == 0


def test_filed_links_find_every_near_pair():
    rng = np.random.default_rng(0)
    centre = rng.integers(0, 2**64, 20, np.uint64)
    bits = np.unique(np.concatenate([centre ^ (np.uint64(1) << np.uint64(i)) ^ np.uint64(2**j) for i in range(0, 64, 9) for j in (3, 40)]))
    label, expected = np.arange(len(bits)), np.arange(len(bits))
    for mask in simhash.filing_masks(2**64 - 1, 4):
        part = bits & np.uint64(mask)
        order = np.argsort(part)
        for a, b in simhash.links(bits[order], part[order], (2**64 - 1) & ~mask, 4):
            simhash.unite(label, order[a], order[b])
    for i in range(len(bits)):
        near = np.flatnonzero(np.bitwise_count(bits[i] ^ bits) <= 4)
        simhash.unite(expected, np.full(len(near), i), near)
    assert np.array_equal(label, expected)


def test_archives_round_trip(spark, tmp_path):
    page, short = "<p>" + "x" * 1200, "<p>short"
    rows = [(1, "http://a/ b\r\nX: y", page), (2, None, page), (None, "http://c", page), (4, "u", short), (5, "u", short), (6, "u", "")]
    pages = spark.createDataFrame([(i, u, p.encode()) for i, u, p in rows], "page_id INT, target_uri STRING, payload BINARY")
    records = warc.with_revisits(pages, "page_id").selectExpr(
        "concat('urn:', coalesce(page_id, 0)) AS record_id", "target_uri", "payload", "concat('urn:', refers_to) AS refers_to")
    warc.write_archives(records, f"{tmp_path}/archives")
    back = {r["record_id"]: r for r in warc.read_archives(spark, f"{tmp_path}/archives").collect()}
    assert {k: r["refers_to"] for k, r in back.items()} == {"urn:1": "urn:2", "urn:2": None, "urn:0": "urn:2",
                                                           "urn:4": None, "urn:5": None, "urn:6": None}
    for i, _, payload in rows:
        got = back[f"urn:{i or 0}"]
        assert (got["payload_bytes"], got["payload_digest"]) == (len(payload), hashlib.sha1(payload.encode()).hexdigest())


def test_repeated_strings_equal_brute_force(spark, empty):
    texts = []
    for _ in range(120):
        text = ""
        while len(text) < RNG.choice([0, 15, 60, 150]):
            old = RNG.choice(texts or ["x"])
            cut = RNG.randrange(len(old) + 1)
            text += RNG.choice([old[cut:cut + 40], "ab" * RNG.randrange(20), words(2)])
        texts.append(text)
    seen = Counter(t[i:i + 21] for t in texts for i in range(len(t) - 20))
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, None)]
    found = repeats.without_repeats(spark.createDataFrame(rows, "doc_id BIGINT, text STRING"), 21).collect()
    for r in found:
        text = r["text"] or ""
        gone = {j for i in range(len(text) - 20) if seen[text[i:i + 21]] > 1 for j in range(i, i + 21)}
        assert bytes(r["kept"]).decode() == "".join(c for j, c in enumerate(text) if j not in gone)
        assert (r["n_removed"], r["n_spans"]) == (len(gone), sum(j - 1 not in gone for j in gone))
    assert repeats.without_repeats(empty).count() == 0


def test_kept_text_has_no_half_characters(spark):
    shared = "abcdefghijklmnopqrstuvwxyz"  # the last byte of both letters before it is shared too
    docs = spark.createDataFrame([(1, "xé" + shared), (2, "yĩ" + shared), (3, None)], "doc_id BIGINT, text STRING")
    kept = repeats.without_repeats(docs, 20, as_text=True).select("doc_id", "kept", "n_removed").collect()
    assert sorted(map(tuple, kept)) == [(1, "x", 27), (2, "y", 27), (3, "", 0)]


def test_fingerprints_add_up_and_ignore_order(spark):
    lines = [words(5) + ".\n" for _ in range(40)]
    rows = [("all", "".join(lines)), ("turned", "".join(lines[::-1])), ("most", "".join(lines[1:])), ("one", lines[0]), ("other", words(300))]
    pieces = spark.createDataFrame(rows, "name STRING, text STRING").select("name", multiset_hash.passages("text").alias("place", "passage"))
    # The empty piece after a final line break counts once in every text.
    pieces = pieces.where("passage <> ''").groupBy("name").agg(*(s.alias(f"s{i}") for i, s in enumerate(multiset_hash.vector_sums("passage"))))
    found = {r[0]: list(r[1:]) for r in pieces.collect()}
    assert found["all"] == found["turned"] == [a + b for a, b in zip(found["most"], found["one"])]
    table = spark.createDataFrame([(found["all"], found["most"], found["other"])], "a ARRAY<BIGINT>, b ARRAY<BIGINT>, c ARRAY<BIGINT>")
    near, far = table.select(multiset_hash.likeness("a", "b"), multiset_hash.likeness("a", "c")).first()
    assert near > 0.9 and far < 0.5


def test_edited_copies(docs, empty):
    rows = {r["doc_id"]: r for r in multiset_hash.edited_likeness(docs).collect()}
    assert len(rows) == len(TEXTS)
    assert rows[10]["edited_sha256"] == hashlib.sha256((TEXTS[10][:350] + TEXTS[9][:349]).encode()).hexdigest()
    assert rows[3]["fingerprint"] == rows[4]["fingerprint"] != rows[5]["fingerprint"]
    assert multiset_hash.edited_likeness(empty).count() == 0


def test_repeated_rows_have_their_own_fingerprints(spark):
    text = words(30)
    rows = [(1, text)] * 3 + [(2, "")] * 2 + [(None, "")] * 2 + [(3, text)]
    found = multiset_hash.edited_likeness(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    assert Counter((r["doc_id"], r["n_chars"]) for r in found) == Counter((i, len(t)) for i, t in rows)
    assert len({r["fingerprint"] for r in found if r["n_chars"]}) == len({r["fingerprint"] for r in found if not r["n_chars"]}) == 1


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, (rng.integers(-9, 9, 6) * (1 + i % 4)).tolist()) for i in range(300)] + [(7, [1] * 6), (None, [1] * 6), (400, None)]
    vectors += [(500 + i, [3] * 6) for i in range(50)]
    rows = spark.createDataFrame(vectors, "vec_id BIGINT, values ARRAY<BIGINT>")
    found = sorted((r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in topk.top_k(rows, "vec_id % 50 = 0", 5).collect())
    usable = [(i, np.array(v)) for i, v in vectors if i is not None and v is not None]
    expected = []
    for n, (i, v) in enumerate(usable):
        if i % 50 == 0:
            best = sorted((-int(v @ w), j) for m, (j, w) in enumerate(usable) if m != n)[:5]
            expected += [(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)]
    assert found == sorted(expected)
    assert topk.top_k(rows.limit(0), "vec_id % 50 = 0", 5).count() == 0


def test_top_k_prunes_no_best_result_of_a_negative_direction(spark):
    rng = np.random.default_rng(2)
    query = np.array([-90, 20, 20, 20, 20])
    long = rng.normal(size=(4000, 5))
    long[:, 0] = -np.abs(long[:, 0])
    long = np.rint(long / np.linalg.norm(long, axis=1)[:, None] * 1000).astype(int)
    long = long[long @ query < 0.6 * 1000 * np.linalg.norm(query)]
    vectors = [query, *long, *(query * n for n in (7, 8, 9))]
    assert len(long) > topk.BUCKET
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id BIGINT, values ARRAY<BIGINT>")
    best = sorted((-int(query @ v), i) for i, v in enumerate(vectors) if i)[:5]
    found = topk.top_k(rows, "vec_id = 0", 5).orderBy("rank").collect()
    assert [(-r["score"], r["vec_id"]) for r in found] == best
