"""Pack tokenised documents into sequences of fixed length.

Only the number of pieces of each length matters to the fit, so it is solved
on that histogram, whose size is bounded by the sequence length. Patterns of
a few lengths that fill a sequence exactly get repeat counts by non-negative
least squares; the counts are rounded down and the pieces left over are
packed best-fit, longest first. Every piece then finds its place by its rank
among the pieces of its length.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerpanel.llm.byte_bpe import ByteBPE, encode_documents
from ledgerpanel.llm.common import read_documents, stored, tokenizer_file

SEQUENCE_TOKENS = 2048
#: The id that ends each document.
END_ID = 0
FIT_STEPS = 300

Pattern = tuple[tuple[int, ...], int]


def full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Combinations of up to four present lengths that fill a sequence, one per row, padded with 0."""
    capacity = len(histogram) - 1
    first = np.flatnonzero(histogram)[::-1]
    rest = capacity - first
    half, third = rest // 2, rest // 3
    zero = np.zeros_like(rest)
    rows = np.concatenate([np.stack(p, 1) for p in (
        (first, rest, zero, zero), (first, half, rest - half, zero), (first, third, rest - third, zero),
        (first, third, third, rest - 2 * third))])
    rows = np.unique(np.sort(rows, 1)[:, ::-1], axis=0)
    return rows[((rows == 0) | (histogram[rows] > 0)).all(1)]


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative least squares: repeats of each pattern that come closest to the histogram.

    Multiplicative steps keep the repeats non-negative and never raise the
    squared error.
    """
    used = patterns > 0
    target = np.where(used, histogram[patterns], 0).sum(1).astype(float)
    repeats = np.ones(len(patterns))
    for _ in range(FIT_STEPS):
        made = np.bincount(patterns.ravel(), np.where(used, repeats[:, None], 0).ravel(), len(histogram))
        repeats *= target / np.maximum(np.where(used, made[patterns], 0).sum(1), 1e-12)
    return repeats


def best_fit(left: np.ndarray) -> list[Pattern]:
    """Best-fit packing, longest pieces first, of a histogram; equal sequences move together."""
    capacity = len(left) - 1
    open_by_room: list[dict[tuple[int, ...], int]] = [{} for _ in range(capacity + 1)]
    for length in np.flatnonzero(left)[::-1].tolist():
        count, room = int(left[length]), length
        while count and room <= capacity:
            if not open_by_room[room]:
                room += 1
                continue
            content, copies = open_by_room[room].popitem()
            moved = min(count, copies)
            if copies > moved:
                open_by_room[room][content] = copies - moved
            content = (*content, length)
            open_by_room[room - length][content] = open_by_room[room - length].get(content, 0) + moved
            count -= moved
            if room - length >= length:  # these sequences now have the tightest room
                room -= length
        each = capacity // length
        for content, copies in (((length,) * each, count // each), ((length,) * (count % each), 1)):
            if copies and content:
                room = capacity - length * len(content)
                open_by_room[room][content] = open_by_room[room].get(content, 0) + copies
    return [item for group in open_by_room for item in group.items()]


def plan_sequences(histogram: np.ndarray) -> list[Pattern]:
    """Patterns of lengths and how often each is used; together they hold every piece of the histogram once.

    ``histogram[n]`` is the number of pieces of ``n`` tokens; the last index
    is the sequence length.
    """
    left = histogram.astype(np.int64).copy()
    if not left.any():
        return []
    patterns = full_patterns(left)
    repeats = np.floor(fit_repeats(patterns, left) + 1e-9).astype(np.int64) if len(patterns) else np.zeros(0, np.int64)
    plan: list[Pattern] = []
    for i in np.argsort(-repeats, kind="stable"):
        lengths, times = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
        copies = min(int(repeats[i]), int((left[lengths] // times).min()))
        if copies > 0:
            left[lengths] -= copies * times
            plan.append((tuple(patterns[i][patterns[i] > 0].tolist()), copies))
    return plan + best_fit(left)


def _places(plan: list[Pattern]) -> Iterator[tuple[int, int, int, int, int]]:
    """(length, first rank, last rank, sequence of the first rank, offset) of each slot of the plan."""
    taken: dict[int, int] = {}
    sequence = 0
    for lengths, copies in plan:
        offset = 0
        for length in lengths:
            rank = taken.get(length, 0)
            yield length, rank, rank + copies - 1, sequence, offset
            taken[length] = rank + copies
            offset += length
        sequence += copies


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Sequences are filled from offset 0 without gaps. The pieces are read more
    than once, so they must come from stored files. Ranks within a length are
    counted in as many shares as there are shuffle partitions, so a length
    that most pieces have does not land in one task.
    """
    spark = pieces.sparkSession
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = [F.col(c) for c in pieces.columns]
    shared = pieces.withColumn("_share", F.pmod(F.xxhash64(*columns), F.lit(shares)))
    counts = shared.groupBy("length", "_share").agg(F.count("*").alias("_n"))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("_n")).collect():  # at most one row per length
        histogram[length] = n
    before = Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "_share", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    ranked = shared.withColumn("_row", F.row_number().over(Window.partitionBy("length", "_share").orderBy(*columns))).join(
        starts, ["length", "_share"]).withColumn("_rank", F.col("_start") + F.col("_row") - 1)
    # The plan has a bounded number of slots: its size depends on the capacity, not on the pieces.
    places = spark.createDataFrame(list(_places(plan_sequences(histogram))),
                                   "_length long, _first long, _last long, _sequence long, offset long")
    return ranked.join(F.broadcast(places), (F.col("length") == F.col("_length")) & F.col("_rank").between(
        F.col("_first"), F.col("_last"))).select(
        *pieces.columns, (F.col("_sequence") + F.col("_rank") - F.col("_first")).alias("sequence_id"), "offset")


def added_tokens(tokenizer: bytes) -> dict[str, int]:
    """The texts that a tokenizer file takes for one token wherever they stand, with their ids."""
    return {token["content"]: token["id"] for token in json.loads(tokenizer)["added_tokens"]}


def token_pieces(docs: DataFrame, ranks: bytes, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id",
                 text_col: str = "text", added: dict[str, int] | None = None) -> DataFrame:
    """Each document's ids and an end id, cut into pieces of at most ``capacity`` tokens.

    A document that is too long has full pieces, except that its first piece
    takes what is over. A null or empty text is one piece with the end id.
    """
    end = np.array([END_ID], "<u4").tobytes()

    def cut(doc_id: object, packed: bytes, _: ByteBPE) -> Iterator[tuple]:
        packed += end
        total = len(packed) // 4
        start, stop, piece = 0, total % capacity or capacity, 0
        while start < total:
            yield doc_id, piece, start, stop - start, zlib.crc32(packed[4 * start:4 * stop])
            start, stop, piece = stop, stop + capacity, piece + 1

    kind = docs.schema[id_col].dataType.simpleString()
    return encode_documents(docs, ranks, cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long",
                            id_col, text_col, added=added)


def pack_corpus(docs: DataFrame) -> DataFrame:
    """Tokenise ``docs`` and pack all of their pieces into sequences of 2048 tokens."""
    pieces = token_pieces(docs, tokenizer_file(None, "byte_bpe_50k.tiktoken"),
                          added=added_tokens(tokenizer_file(None, "byte_bpe_50k.json")))
    return pack(stored(pieces, "pieces"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents table into as few 2048-token sequences as the fit finds."""
    return pack_corpus(read_documents(spark, data_dir))
