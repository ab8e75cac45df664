"""Document fingerprints that add up: sums of vectors hashed from passages.

A text's paragraphs are cut at clause ends, and each passage is hashed to a wide
vector of zeros and ones. The fingerprint is the sum of these vectors, three
lanes to a 64-bit number, so lanes count modulo powers of two. Reordering
passages keeps it; adding or removing a passage adds or subtracts that passage's
vector; and the angle between two fingerprints estimates how much of their
passages two texts share. Built from SQL functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.common import documents, with_position, with_row_id

PASSAGE_END = r"(?<=\n)|(?<=[.,;:!?|])(?= )"  # after a line break, or between a mark and a space
LANE_BITS = 20
LANES = sum(1 << LANE_BITS * i for i in range(3))  # the lowest bit of each lane
SEEDS = (0, 1)
MAX_BROADCAST_ROWS = 500_000  # pairs of ids
BUCKET_IDS = 2048  # ids per bucket; only rows that repeat an id, or have none, can make it larger


def passages(text: str) -> Column:
    """One row per passage with its place, delimiters kept; an empty text is one empty passage."""
    return F.posexplode(F.split(text, PASSAGE_END))


def vector_sums(passage: str) -> list[Column]:
    """Aggregates that add the vectors of a group's passages, then their number."""
    hashes = [F.xxhash64(F.lit(seed), F.col(passage)) for seed in SEEDS]
    return [F.sum(F.shiftrightunsigned(h, i).bitwiseAND(F.lit(LANES))) for h in hashes for i in range(LANE_BITS)] \
        + [F.count(F.lit(1))]


def fingerprint_text(vector: str) -> Column:
    return F.array_join(F.transform(vector, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def lanes_added(x: Column, y: Column, sign: int = 1) -> Column:
    """The sum (or, for -1, the difference) of each lane by itself: none carries into the next.

    The lanes' highest bits are left out of the arithmetic and put in afterwards.
    """
    high = F.lit(LANES << (LANE_BITS - 1))
    low = F.lit((LANES << (LANE_BITS - 1)) - LANES)
    if sign > 0:
        return (x.bitwiseAND(low) + y.bitwiseAND(low)).bitwiseXOR(x.bitwiseXOR(y).bitwiseAND(high))
    return (x.bitwiseOR(high) - y.bitwiseAND(low)).bitwiseXOR(F.bitwise_not(x.bitwiseXOR(y)).bitwiseAND(high))


def added(a: str | Column, b: str | Column, sign: int = 1) -> Column:
    """The fingerprint vector of the passages of ``a`` with (or, for -1, without) those of ``b``."""
    def packed(vector: str | Column) -> Column:
        return F.slice(vector, 1, len(SEEDS) * LANE_BITS)

    number = F.element_at(a, -1) + sign * F.element_at(b, -1)
    return F.concat(F.zip_with(packed(a), packed(b), lambda x, y: lanes_added(x, y, sign)), F.array(number))


def likeness(a: str, b: str) -> Column:
    """Estimated share of common passages, 0 to 1; 1 for equal fingerprints.

    Each lane is 1 for about half of all passages. Twice a lane less the number
    of passages thus has mean 0, and unrelated texts come out near 0. Beyond
    2**20 passages lanes start anew, and only equality says anything.
    """
    def centred(vector: str) -> Column:
        packed = F.slice(vector, 1, len(SEEDS) * LANE_BITS)
        lane = (1 << LANE_BITS) - 1
        return F.flatten(F.transform(packed, lambda x: F.array(*(
            (2 * F.shiftright(x, LANE_BITS * i).bitwiseAND(F.lit(lane)) - F.element_at(vector, -1)).cast("double")
            for i in range(3)))))

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, p: total + p)

    cosine = dot(centred(a), centred(b)) / F.sqrt(dot(centred(a), centred(a)) * dot(centred(b), centred(b)))
    return F.when(F.col(a) == F.col(b), 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(F.nanvl(cosine, F.lit(0.0)), F.lit(0.0)))))


def next_in_line(docs: DataFrame) -> DataFrame:
    """Documents in buckets of descending ``doc_id`` and ``row``, each followed by a guest.

    The guest is the first document of the next bucket (after the last: of the
    first), so every document meets its successor without a global sort of texts.
    """
    bucketed = docs.withColumn("bucket", F.coalesce(F.floor(F.col("doc_id") / BUCKET_IDS), F.lit(-1 << 62)))
    heads = bucketed.groupBy("bucket").agg(F.max(F.struct("doc_id", "row")).alias("head"))
    line = with_position(heads, [F.desc("bucket")], "place", "fingerprint_buckets")
    hosts = line.select(F.col("bucket").alias("host"), (F.col("place") + 1).alias("next"))
    buckets = line.count()
    guests = (hosts.join(line, F.col("next") % F.lit(buckets) == F.col("place"))
              .select(F.col("host"), F.col("head.row").alias("guest_row")))
    if buckets <= MAX_BROADCAST_ROWS:
        guests = F.broadcast(guests)  # else texts are shuffled once more, as for ids with wide gaps
    return bucketed.withColumn("guest", F.lit(False)).unionByName(
        docs.join(guests, F.col("row") == F.col("guest_row"))
        .select(*docs.columns, F.col("host").alias("bucket"), F.lit(True).alias("guest")))


def edited_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and a copy whose second half is the next text's start.

    Null texts count as empty. The next document is the one with the next smaller
    ``doc_id``, or another row with the same one; after the last comes the first. A
    single document follows itself. Every row gives one row, also where rows repeat.
    """
    texts = with_row_id(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "row")
    order = Window.partitionBy("bucket").orderBy("guest", F.desc("doc_id"), F.desc("row"))
    half = F.floor(F.length("text") / 2).cast("int")
    pairs = next_in_line(texts).withColumn("following", F.lead("text").over(order)).withColumn(
        "edited", F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("following", F.lit(1), half)))
    keys = ["bucket", "guest", "doc_id", "row", "n_chars", "edited_sha256"]
    both = pairs.select("bucket", "guest", "doc_id", "row", F.length("text").cast("long").alias("n_chars"),
                        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                        F.explode(F.array(F.struct(F.lit(0).alias("edit"), "text"),
                                          F.struct(F.lit(1).alias("edit"), F.col("edited").alias("text")))).alias("v"))
    pieces = both.where("v.text IS NOT NULL").select(*keys, "v.edit", passages("v.text").alias("place", "passage")) \
        .withColumn("part", F.shiftright("place", LANE_BITS - 1))
    # Rows stay in their buckets from here on: no exchange is needed for these keys.
    sums = vector_sums("passage")
    # A part of a text is short enough that no lane of its sum overflows.
    parts = pieces.groupBy(*keys, "edit", "part").agg(*(s.alias(f"s{i}") for i, s in enumerate(sums))) \
        .select(*keys, "edit", F.array(*(f"s{i}" for i in range(len(sums)))).alias("vector"))
    vectors = parts.groupBy(*keys, "edit").agg(F.collect_list("vector").alias("vectors")).withColumn(
        "vector", F.aggregate(F.slice("vectors", 2, F.greatest(F.size("vectors") - 1, F.lit(0))), F.col("vectors")[0], lambda x, y: added(x, y)))
    rows = vectors.groupBy(*keys).agg(F.max(F.when(F.col("edit") == 0, F.col("vector"))).alias("own"),
                                      F.max(F.when(F.col("edit") == 1, F.col("vector"))).alias("changed"))
    rows = rows.withColumn("next", F.lead("own").over(order)).where(~F.col("guest"))
    return rows.select("doc_id", "n_chars", "edited_sha256", fingerprint_text("own").alias("fingerprint"),
                       fingerprint_text("changed").alias("edited_fingerprint"),
                       likeness("own", "changed").alias("near_edited"), likeness("own", "next").alias("near_next"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Additive fingerprints of all documents and of their edited copies."""
    return edited_likeness(documents(spark, tables_dir))
