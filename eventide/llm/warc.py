"""Web archives in WARC files whose records share a Zstandard dictionary.

Every task writes archives of a set size: a skippable frame with a dictionary
built from the archive's own first records, then one compressed frame per record,
so a record can be read alone. Spark's text writer puts the frames into the file
system (with its commit protocol, so lost tasks leave nothing behind); its line
separator is an empty skippable frame, which decoders pass over.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import new_run_dir
from eventide.sources.tables import read_table

DICTIONARY_MAGIC, EMPTY_FRAME = 0x184D2A5D, struct.pack("<II", 0x184D2A50, 0)
DICTIONARY_BYTES, SAMPLE_BYTES = 64 << 10, 4 << 20
ARCHIVE_BYTES = 32 << 20  # a fuller archive is closed; has to exceed the sample and its dictionary
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "2026-01-01T00:00:00Z"

READ = ("record_id string, target_uri string, record_type string, refers_to string, "
        "payload_bytes long, payload_digest string")


def header_value(text: str | None) -> str | None:
    """``text`` fit for a header line: control characters and blanks escaped."""
    return None if text is None else "".join(quote(c) if c <= " " or c == "\x7f" else c for c in text)


def record(record_id: str, target_uri: str | None, payload: bytes, refers_to: str | None, date: str = DATE) -> bytes:
    """A response record, or with ``refers_to`` a revisit, which has no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if refers_to else payload)
    fields = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
              "WARC-Target-URI": header_value(target_uri), "WARC-Refers-To": refers_to and f"<{refers_to}>",
              "WARC-Profile": refers_to and SAME_PAYLOAD,
              "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary for records like ``samples``; too few to train on serve as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=1024, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[-DICTIONARY_BYTES:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def frames(records: Iterator[bytes]) -> Iterator[bytes]:
    """The dictionary's skippable frame, then a frame for each record."""
    first, size = [], 0
    for one in records:
        first.append(one)
        size += len(one)
        if size >= SAMPLE_BYTES:
            break
    if not first:
        return
    shared = dictionary([one[:SAMPLE_BYTES // 32] for one in first])
    yield struct.pack("<II", DICTIONARY_MAGIC, len(shared.as_bytes())) + shared.as_bytes()
    packer = zstandard.ZstdCompressor(dict_data=shared, write_checksum=True)
    yield from map(packer.compress, first)
    del first
    yield from map(packer.compress, records)


def archives(records: Iterator[bytes], size: int = ARCHIVE_BYTES) -> Iterator[bytes]:
    """The records in archives that each end with the record that fills ``size`` bytes."""
    for first in records:
        parts, filled = [], 0
        for frame in frames(chain([first], records)):
            parts.append(frame)
            filled += len(frame)
            if filled >= size:
                break
        yield b"".join(parts)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``record_id, target_uri, payload, refers_to`` rows, every archive a file."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (record(*(c[i].as_py() for c in batch.columns)) for batch in batches for i in range(batch.num_rows))
        for archive in archives(rows):
            yield pa.RecordBatch.from_pydict({"value": pa.array([archive], pa.binary())})

    packed = pages.select("record_id", "target_uri", "payload", "refers_to").mapInArrow(run, "value binary")
    # The writer copies the bytes of a string as they are.
    packed.select(F.col("value").cast("string")).write.option("lineSep", EMPTY_FRAME.decode()) \
        .option("maxRecordsPerFile", 1).text(path)


def records_in(content: bytes) -> Iterator[tuple]:
    """The records of an archive, each payload checked against its digest."""
    magic, size = struct.unpack_from("<II", content)
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not start with a dictionary")
    shared = zstandard.ZstdCompressionDict(content[8:8 + size])
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=shared).stream_reader(content, read_across_frames=True))
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"a record starts with {line[:40]!r}")
        fields = dict(h.decode().rstrip("\r\n").split(": ", 1) for h in iter(stream.readline, b"\r\n"))
        http, _, payload = stream.read(int(fields["Content-Length"])).partition(b"\r\n\r\n")
        stream.read(4)
        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        kind, refers_to = fields["WARC-Type"], fields.get("WARC-Refers-To")
        if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
        size = len(payload) if kind == "response" else int(http.rpartition(b"Content-Length: ")[2])
        yield (fields["WARC-Record-ID"][1:-1], fields.get("WARC-Target-URI"), kind,
               refers_to and refers_to[1:-1], size, digest)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in READ.split(", ")]
        for batch in batches:
            for content in batch.column("content"):
                rows = [*records_in(content.as_py())] if len(content.as_buffer()) else []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if n == "payload_bytes" else pa.string())
                                                      for n, c in zip(names, zip(*rows))], names=names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(run, READ)


def with_revisits(pages: DataFrame, key: str, least_bytes: int = 1000) -> DataFrame:
    """Add ``refers_to``: the largest ``key`` with the same payload, if that is another row's.

    Payloads under ``least_bytes`` never refer. Rows that share the largest key
    all keep their payload; a row with a null key refers to any keyed one.
    """
    digested = pages.withColumn("_digest", F.sha1("payload"))
    repeated = (pages.where(F.octet_length("payload") >= least_bytes).select(key, F.sha1("payload").alias("_digest"))
                .groupBy("_digest").agg(F.max(key).alias("_kept"), F.count("*").alias("_rows")).where("_rows > 1"))
    return (digested.join(repeated.drop("_rows"), "_digest", "left")
            .withColumn("refers_to", F.when(~F.col(key).eqNullSafe(F.col("_kept")), F.col("_kept")))
            .drop("_digest", "_kept"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then report every record as read back."""
    pages = read_table(spark, tables_dir, "pages").select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))

    def name(column: str) -> Column:
        return F.concat(F.lit("urn:page:"), F.col(column).cast("string"))

    records = with_revisits(pages, "page_id").select(F.coalesce(name("page_id"), F.lit("urn:page:")).alias("record_id"),
                                                     F.col("url").alias("target_uri"), "payload", name("refers_to").alias("refers_to"))
    path = new_run_dir(spark, "web_archives")
    write_archives(records, path)

    def number(column: str) -> Column:
        return F.expr(f"try_cast(substring({column}, 10) AS bigint)")

    return read_archives(spark, path).select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                                             "record_type", number("refers_to").alias("refers_to"))
