"""SentencePiece encoding and decoding on the ``tokenizers`` library.

The model file is read as the protocol buffer it is; its pieces, scores,
normaliser and byte pieces build an equal tokenizer. A text is cut into words,
signs and line breaks where no piece of the model reaches across, so its ids are
theirs one after the other: each worker encodes a word once, in multithreaded
batches, and checks its ids against the ``sentencepiece`` library.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from eventide.llm.common import documents, few_rows, worker_model
from eventide.llm.word_bpe import make_room

SPACE = "▁"  # stands for a space in pieces
LETTERS = "A-Za-z\u00c0-\u024f"
#: Ways to cut a text into units, finest first; a model's pieces decide which one is safe.
CUTS = [re.compile(f"{SPACE}*[{LETTERS}]+|{SPACE}*[^{LETTERS}{SPACE}\n]+|{SPACE}+|\n"),
        re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")]
NORMAL, UNKNOWN, BYTE, UNIGRAM = 1, 2, 6, 1  # piece types and the model type of the file format
#: Added to a model file: normaliser settings 3 (a space before each text) and 4 (no extra spaces) are off.
KEEP_SPACES = bytes([3 << 3 | 2, 4, 3 << 3, 0, 4 << 3, 0])
MAX_WORDS = 400_000  # cached per Python worker
TEXTS, AT_ONCE = 256, 8192  # texts and new words encoded together


def fields(data: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Number and value of each field of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
            continue
        size = {1: 8, 5: 4}.get(kind) or varint()
        value = data[at:at + size]
        at += size
        yield number, struct.unpack("<f", value)[0] if kind == 5 else value


def model_parts(path: str) -> tuple[list[dict], dict, dict]:
    """A model file's pieces, training settings and normaliser settings, by field number."""
    with open(path, "rb") as file:
        message = [*fields(file.read())]
    pieces = [{1: b"", 2: 0.0, 3: 1} | dict(fields(v)) for n, v in message if n == 1]
    trainer = next((dict(fields(v)) for n, v in message if n == 2), {})
    return pieces, trainer, {3: 1, 4: 1} | next((dict(fields(v)) for n, v in message if n == 3), {})


def built(path: str) -> Tokenizer:
    """The tokenizer equal to a SentencePiece model."""
    pieces, trainer, rules = model_parts(path)
    names = [p[1].decode() for p in pieces]
    unknown = next(i for i, p in enumerate(pieces) if p[3] == UNKNOWN)
    fallback = any(p[3] == BYTE for p in pieces)
    if trainer.get(3, UNIGRAM) == UNIGRAM:
        model = models.Unigram([(n, p[2]) for n, p in zip(names, pieces)], unk_id=unknown, byte_fallback=fallback)
    else:
        ids = {n: i for i, n in enumerate(names)}
        merges = [(-pieces[i][2], i, name[:cut], name[cut:]) for name, i in ids.items() if pieces[i][3] == 1
                  for cut in range(1, len(name)) if name[:cut] in ids and name[cut:] in ids]
        model = models.BPE(ids, [(a, b) for _, _, a, b in sorted(merges)], unk_token=names[unknown],
                           fuse_unk=True, byte_fallback=fallback)
    tokenizer = Tokenizer(model)
    steps = [normalizers.Precompiled(rules[2])] if rules.get(2) else []
    if rules[4]:
        steps += [normalizers.Replace(Regex(" +"), " "), normalizers.Strip()]
    steps += [normalizers.Prepend(SPACE)] if rules[3] else []
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    tokenizer.decoder = decoders.Sequence([decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(),
                                           decoders.Strip(" ", int(bool(rules[3])), 0)])
    return tokenizer


def piece_bytes(path: str) -> tuple[list[bytes], int]:
    """The bytes each id stands for, and how many spaces encoding puts before a text."""
    pieces, _, rules = model_parts(path)
    return [bytes([int(p[1][3:-1], 16)]) if p[3] == BYTE else p[1].replace(SPACE.encode(), b" ")
            for p in pieces], int(bool(rules[3]))


def units(pieces: list[str]) -> Callable[[str], list[str]]:
    """The finest way to cut texts that leaves all ``pieces`` whole."""
    for cut in CUTS:
        if all(len(cut.findall(p)) <= 1 for p in pieces):
            return cut.findall
    raise ValueError("the model has pieces of more than one word")


class Words(dict):
    """normalised word with its space marks -> its ids, 4 bytes each"""

    def __init__(self, path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
        self.tokenizer, self.normaliser = built(path), None
        pieces, _, rules = model_parts(path)
        self.units = units([p[1].decode() for p in pieces if p[3] == NORMAL])
        if rules.get(2) or rules[4]:
            self.normaliser = self.tokenizer.normalizer
        self.before = SPACE * bool(rules[3])
        self.tokenizer.normalizer = normalizers.Sequence([])  # words arrive normalised
        with open(path, "rb") as file:
            self.other = SentencePieceProcessor(model_proto=file.read() + KEEP_SPACES)
        self.differing: set[str] = set()  # words to which the two libraries give other ids

    def split(self, text: str) -> list[str]:
        """The normalised words and line breaks of a text."""
        if not text:
            return []
        return self.units(self.normaliser.normalize_str(text) if self.normaliser else self.before + text.replace(" ", SPACE))

    def learn(self, words: set[str]) -> None:
        make_room(self, MAX_WORDS)
        self.differing = {w for w in self.differing if w in self}
        new = [*words.difference(self)]
        for start in range(0, len(new), AT_ONCE):
            some = new[start:start + AT_ONCE]
            checked = self.other.encode([w.replace(SPACE, " ") for w in some])
            for word, ours, theirs in zip(some, self.tokenizer.encode_batch_fast(some), checked):
                ids = ours.ids
                self[word] = array("I", ids).tobytes()
                if ids != theirs:
                    self.differing.add(word)


def encoded(docs: DataFrame, path: str) -> DataFrame:
    """Add ``ids`` and ``parity``: whether both libraries give these ids for every word.

    ``path`` is a model file every executor can read. Null and empty texts have no ids.
    """
    docs = docs.drop("ids", "parity")
    schema = StructType([*docs.schema.fields]).add("ids", ArrayType(IntegerType())).add("parity", "boolean")
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = worker_model(Words, path)
        for batch in few_rows(batches, TEXTS):
            texts = [words.split(t) for t in batch.column("text").to_pylist()]
            words.learn(set(chain.from_iterable(texts)))
            ids = [b"".join(map(words.__getitem__, text)) for text in texts]
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            same = pa.array([words.differing.isdisjoint(text) for text in texts], pa.bool_())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists.cast(arrow.field("ids").type), same], schema=arrow)

    return docs.mapInArrow(run, schema)


def decoded(tokens: DataFrame, path: str) -> DataFrame:
    """Add ``decoded``: the text of ``ids``; bytes that are not UTF-8 become U+FFFD."""
    tokens = tokens.drop("decoded")
    schema = StructType([*tokens.schema.fields]).add("decoded", "string")
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, before = worker_model(piece_bytes, path)
        for batch in few_rows(batches):
            texts = []
            for ids in batch.column("ids"):
                text = b"".join(map(pieces.__getitem__, ids.values.to_numpy().tolist())) if ids.is_valid else b""
                texts.append(text[before:].decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], schema=arrow)

    return tokens.mapInArrow(run, schema)


def sentencepiece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode all documents: token counts, checksums and both checks."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokens = encoded(documents(spark, tables_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text")), path)
    back = decoded(tokens, path)
    return back.select("doc_id", F.size("ids").alias("n_tokens"), "parity", (F.col("decoded") == F.col("text")).alias("round_trip"),
                       F.xxhash64("ids").alias("ids_hash"))
