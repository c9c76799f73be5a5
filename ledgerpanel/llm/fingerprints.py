"""Context-triggered piecewise hashing: short signatures that stay alike when parts of a text change.

A rolling hash over the last eight bytes ends a piece wherever its low bits
are all ones, so the pieces depend on the text near their ends only and an
edit changes the pieces it touches. Each piece becomes one of 64 letters.
Pieces shorter than half the block size are joined to the next, so that the
letters of repetitive texts, which can have far more ends, cover all of them.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerpanel.llm.common import arrow_schema, id_and_text, read_documents, record_batches, stored

ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
#: The block size is the power of two that gives a text half this many blocks up to all of them.
PIECES = 64
#: Signatures without a common run of this many letters are unrelated.
COMMON_RUN = 3
_STEP = 0x01000193


def fingerprint(text: str) -> str:
    """``level:signature:coarser signature`` of a whole text; pieces end about every 2**level bytes.

    The second signature is that of the next level, so that texts of
    somewhat different length still share a block size. Equal texts have
    equal fingerprints; the empty text has ``0::``.
    """
    data = np.frombuffer(text.encode(), np.uint8)
    if not len(data):
        return "0::"
    rolling = data.astype(np.uint32)
    for width in (1, 2, 4):  # window of 1 byte to windows of 2, 4 and 8
        rolling[width:] += rolling[:-width] * np.uint32(pow(_STEP, width, 1 << 32))
    rolling ^= rolling >> np.uint32(15)
    rolling *= np.uint32(0x2C1B3C6D)
    rolling ^= rolling >> np.uint32(13)
    level = (max(0, len(data) - 1) // PIECES).bit_length()
    ends = _ends(rolling, level)
    coarser = ends[(rolling[ends] & _mask(level + 1)) == _mask(level + 1)]
    return f"{level}:{_signature(rolling, ends, level)}:{_signature(rolling, coarser, level + 1)}"


def _mask(level: int) -> np.uint32:
    return np.uint32((1 << min(level, 32)) - 1)


def _ends(rolling: np.ndarray, level: int) -> np.ndarray:
    return np.flatnonzero((rolling & _mask(level)) == _mask(level))


def _signature(rolling: np.ndarray, ends: np.ndarray, level: int) -> str:
    """One letter for each piece, from the sum of its window hashes."""
    least, after = max(1, (1 << level) // 2), (ends + 1).tolist()
    starts, at = [0], bisect_left(after, least)
    while at < len(after) and after[at] < len(rolling):
        starts.append(after[at])
        at = bisect_left(after, after[at] + least, at + 1)
    sums = np.add.reduceat(rolling, starts, dtype=np.uint32)
    return ALPHABET[(sums * np.uint32(0x9E3779B1)) >> np.uint32(26)].tobytes().decode()


def likeness(a: str, b: str) -> float:
    """How alike two fingerprints are, 0 to 1, by edit distance at a block size that both have."""
    if a == b:
        return 1.0
    (level_a, fine_a, coarse_a), (level_b, fine_b, coarse_b) = a.split(":"), b.split(":")
    by_level = {int(level_a): fine_a, int(level_a) + 1: coarse_a}
    return max((_similar(by_level[at], s) for at, s in ((int(level_b), fine_b), (int(level_b) + 1, coarse_b)) if at in by_level),
               default=0.0)


def _similar(a: str, b: str) -> float:
    """1 less the edit distance (insertions and deletions) over the summed lengths."""
    if not a or not b:
        return float(a == b)
    run = min(COMMON_RUN, len(a), len(b))
    if {a[i:i + run] for i in range(len(a) - run + 1)}.isdisjoint(b[i:i + run] for i in range(len(b) - run + 1)):
        return 0.0
    at: dict[str, int] = {}
    for i, c in enumerate(a):
        at[c] = at.get(c, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for c in b:  # zero bits of row count the longest common subsequence so far
        hit = row & at.get(c, 0)
        row = ((row + hit) | (row - hit)) & full
    return 2 * (len(a) - row.bit_count()) / (len(a) + len(b))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` for every row; a null text is empty and repeated rows each count."""
    schema = f"doc_id {docs.schema[id_col].dataType.simpleString()}, fingerprint string"
    arrow = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([fingerprint(t) for t in batch["text"].to_pylist()], pa.string())], schema=arrow)

    return id_and_text(docs, id_col, text_col).mapInArrow(run, schema)


COMPARED = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compare(doc_id: object, text: str, own: str, after: str, after_print: str) -> tuple:
    """One row of :func:`compare_with_edited` for a text and the text that follows it."""
    third = len(text) // 3
    edited = text[:len(text) - third] + after[:third]
    edited_print = fingerprint(edited)
    return (doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), own, edited_print,
            likeness(own, edited_print), likeness(own, after_print))


def compare_with_edited(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each text, and the text whose last third is replaced by the start of the next document.

    Documents follow each other by descending id, the first after the last.
    Rows of equal id follow each other by text; null ids come last. The
    texts are sorted once over the cluster. Each task pairs neighbours as
    they stream by and hands on only its first and last text, which a
    second, small step pairs across the tasks.
    """
    loose = "part int, is_last boolean, text string, "
    schema = loose + COMPARED
    arrow = arrow_schema(schema)

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        before = None
        for batch in batches:
            for part, key, text in zip(*(batch[c].to_pylist() for c in ("part", "doc_id", "text"))):
                here = (key, text, fingerprint(text))
                if before is None:
                    yield (part, False, text, key, None, None, here[2], None, None, None)
                else:
                    yield (None, None, None, *_compare(*before, *here[1:]))
                before = here
        if before is not None:
            yield (part, True, before[1], before[0], None, None, before[2], None, None, None)

    order = [F.col("doc_id").desc_nulls_last(), F.col("text")]
    rows = id_and_text(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(partitions, order[0]).sortWithinPartitions(*order)
    paired = stored(ordered.withColumn("part", F.spark_partition_id()).mapInArrow(
        lambda batches: record_batches(neighbours(batches), arrow, 2000), schema), "neighbours")

    # Two rows for each task: the last text of one task is followed by the first of the next.
    ends = paired.where("part IS NOT NULL")
    parts = ends.where("NOT is_last").select("part")
    following = parts.select("part", F.coalesce(F.lead("part").over(Window.orderBy("part")), F.min("part").over(
        Window.partitionBy())).alias("next_part"))
    firsts = ends.where("NOT is_last").select(F.col("part").alias("next_part"), F.col("text").alias("after"),
                                              F.col("fingerprint").alias("after_print"))
    across = ends.where("is_last").join(following, "part").join(firsts, "next_part").select(
        "doc_id", "text", "fingerprint", "after", "after_print")
    out = arrow_schema(COMPARED)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from record_batches((_compare(*row) for b in batches for row in zip(*(c.to_pylist() for c in b.columns))), out)

    return paired.where("part IS NULL").select(*out.names).unionByName(across.mapInArrow(compare, COMPARED))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and their likeness to an edited copy and to the next document."""
    return compare_with_edited(read_documents(spark, data_dir))
