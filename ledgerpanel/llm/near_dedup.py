"""Near-duplicate detection with SimHash fingerprints and pigeonring filtering.

Cut two 64-bit fingerprints into m segments in a ring. If they differ in at
most d bits, then from some segment on, every chain of l segments differs in
at most l*d/m bits. With enough segments the first two of that chain are
therefore equal, and so are two of the next three; these four segments, half
of all bits for up to three differing ones, are the join key. The longer
chains prune candidates before the full distance is taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerpanel.llm.common import any_names, arrow_schema, id_and_text, read_documents, row_key, stored

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Shingles hashed at once, which bounds the memory for very long texts.
BLOCK = 65_536


def simhash(text: bytes, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text's word shingles, unsigned; 0 if it has no words.

    A-Z are lower-cased and words end at ASCII white space. Repeated shingles
    count each time. A bit is set if it is set in over half of the hashes.
    """
    words = text.lower().split()
    if not words:
        return 0
    last = max(1, len(words) - words_per_shingle + 1)
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for start in range(0, last, BLOCK):
        block = words[start:min(last, start + BLOCK) + words_per_shingle - 1]
        shingles = map(b" ".join, zip(*(block[i:] for i in range(words_per_shingle)))) if len(
            words) >= words_per_shingle else [b" ".join(words)]
        hashes = np.array([digest(s, HASH_SEED) for s in shingles], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > last).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words_per_shingle: int) -> DataFrame:
    """``doc_id, key, bits`` per row: ``bits`` is the fingerprint as a signed long, ``key`` identifies id and text."""
    rows = id_and_text(docs, id_col, text_col).select(
        "doc_id", row_key(F.col("doc_id"), F.col("text")).alias("key"), F.col("text").cast("binary").alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, key struct<a:bigint,b:bigint>, bits long"
    arrow = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([simhash(t, words_per_shingle) for t in batch["text"].to_pylist()], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["key"].cast(arrow.field("key").type), pa.array(bits)], schema=arrow)

    return rows.mapInArrow(run, schema)


def _rotated(bits: Column, by: Column | int) -> Column:
    return F.call_function("shiftleft", bits, F.lit(by) if isinstance(by, int) else by).bitwiseOR(
        F.call_function("shiftrightunsigned", bits, 64 - by if isinstance(by, Column) else F.lit((64 - by) % 64)))


def links(bits: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs ``u > v`` of the distinct fingerprints in ``bits`` that differ in at most ``max_bits`` bits."""
    segments = 8
    while 5 * max_bits >= 2 * segments:  # until five segments hold at most one differing bit
        segments *= 2
    width = 64 // segments
    keys = []
    for i in range(segments):
        ring = _rotated(F.col("bits"), i * width)
        part = [F.shiftrightunsigned(ring, 64 - n * width).bitwiseAND(F.lit((1 << width) - 1)) for n in range(1, 6)]
        for n, (x, y) in enumerate(((2, 3), (2, 4), (3, 4))):
            key = F.lit(3 * i + n).cast("long")  # the lowest bits tell the first segment and which others are equal
            for place, value in enumerate((part[0], part[1], part[x], part[y])):
                key = key.bitwiseOR(F.shiftleft(value, 8 + place * width))
            keys.append(key)
    dealt = bits.select("bits", F.explode(F.array(*keys)).alias("key"))
    a, b = dealt.select("key", F.col("bits").alias("u")), dealt.select("key", F.col("bits").alias("v"))
    start = F.floor(F.col("key").bitwiseAND(F.lit(255)) / 3).cast("int") * width
    ring = _rotated(F.col("u").bitwiseXOR(F.col("v")), start)
    chain = F.col("u") > F.col("v")
    for length in range(2, segments + 1):
        chain &= F.bit_count(F.shiftrightunsigned(ring, 64 - length * width)) <= length * max_bits // segments
    return a.join(b, "key").where(chain).select("u", "v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``u > v`` edges: every node but the least of each component, with that least one.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to the least node it knows. The edges
    of a component shrink to a star; none is ever gathered in one place.
    """
    def summary(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())

    edges = stored(edges, "links")
    before = None
    while (now := summary(edges)) != before:
        before = now
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = stored(edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v").union(
            least.select("u", F.col("m").alias("v"))).distinct(), "links")
    return edges


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """For every row: ``doc_id, fingerprint, component_id, key``.

    Fingerprints link at ``max_bits`` or fewer differing bits.
    ``component_id`` is the smallest id reachable over links, the row's own
    included; it is null only where no row of the component has an id. Null
    texts are empty and have fingerprint zero, as have texts without words.
    """
    rows = stored(fingerprints(docs, id_col, text_col, words_per_shingle), "fingerprints")
    distinct = rows.groupBy("bits").agg(F.min("doc_id").alias("least_id"))
    star = components(links(distinct.select("bits"), max_bits)).withColumnsRenamed({"u": "bits", "v": "root"})
    rooted = distinct.join(star, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least_id").alias("component_id")), "root")
    return rows.join(named.select("bits", "root", "component_id"), "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id", "root", "key")


@any_names
def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each component: that with the smallest id.

    All columns stay as they are. Rows without an id go before those with one.
    """
    found = near_duplicates(docs, id_col, text_col, words_per_shingle, max_bits)
    stay = found.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("_least")).select(
        "_least.key.a", "_least.key.b")
    key = row_key(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")))
    marked = docs.select(F.struct(*docs.columns).alias("_row"), key.alias("_key")).select("_row", "_key.a", "_key.b").join(
        stay, ["a", "b"], "left_semi")
    same = Window.partitionBy("a", "b").orderBy("a")  # repeated rows share the key: one of them stays
    return marked.withColumn("_repeat", F.row_number().over(same)).where("_repeat = 1").select("_row.*")


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(read_documents(spark, data_dir)).select("doc_id", "fingerprint", "component_id")
