"""Exact de-duplication by content-defined chunk recipes.

Texts are cut where their own bytes say so, and each distinct chunk gets an
identifier. Chunks are compared byte by byte once, which proves that equal
identifiers mean equal chunks. A document is then its ordered list of
identifiers, and only these short lists are grouped: long texts move over
the network once at most, as chunks, however many copies there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpanel.llm.common import arrow_schema, id_and_text, read_documents, record_batches, stored

WINDOW = 8
#: A chunk ends where the hash of the last eight bytes is below 2**-BOUNDARY_BITS of its range.
BOUNDARY_BITS = 11
MIN_CHUNK, MAX_CHUNK = 512, 16_384
IDENTIFIER_BYTES = 16


def cut(data: bytes) -> list[bytes]:
    """The content-defined chunks of ``data``, in order; none if it is empty."""
    if len(data) <= MIN_CHUNK:
        return [data] if data else []
    windows = np.ndarray((len(data) - WINDOW + 1,), "<u8", data, strides=(1,))
    ends = np.flatnonzero((windows * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BOUNDARY_BITS) == 0) + WINDOW
    chunks, start = [], 0
    while len(data) - start > MIN_CHUNK:
        at = np.searchsorted(ends, start + MIN_CHUNK)
        end = min(int(ends[at]) if at < len(ends) else len(data), start + MAX_CHUNK, len(data))
        chunks.append(data[start:end])
        start = end
    return chunks + [data[start:]] if start < len(data) else chunks


def identifier(chunk: bytes, size: int) -> bytes:
    return hashlib.blake2b(chunk, digest_size=size).digest()


def _chunks(texts: DataFrame, size: int) -> DataFrame:
    """``identifier, chunk`` of every chunk of every text."""
    arrow = pa.schema([("identifier", pa.binary()), ("chunk", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {chunk for data in batch["text"].to_pylist() for chunk in cut(data)}
            yield from record_batches(((identifier(c, size), c) for c in found), arrow)

    return texts.select("text").mapInArrow(run, "identifier binary, chunk binary")


def _recipes(texts: DataFrame, size: int) -> DataFrame:
    """``doc_id, text_sha256, recipe``: the recipe joins the identifiers of the text's chunks in order."""
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, text_sha256 string, recipe binary"
    arrow = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from record_batches(
                ((key, hashlib.sha256(data).hexdigest(), b"".join(identifier(c, size) for c in cut(data)))
                 for key, data in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())), arrow)

    return texts.mapInArrow(run, schema)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     identifier_bytes: int = IDENTIFIER_BYTES) -> DataFrame:
    """For every row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Rows with identical texts form a group, of which the row with the largest
    id stays. Null texts are empty. Of repeated rows with that same id one
    stays; a null id stays only where no row of the group has an id.

    Should two different chunks ever share an identifier, identifiers are
    made anew with twice the length.
    """
    texts = id_and_text(docs, id_col, text_col).withColumn("text", F.col("text").cast("binary"))
    while not _chunks(texts, identifier_bytes).distinct().groupBy("identifier").count().where("count > 1").isEmpty():
        identifier_bytes *= 2
    # Both sides are stored, so the join can split the rows of a very frequent text.
    rows = stored(_recipes(texts, identifier_bytes).groupBy("recipe", "doc_id", "text_sha256").agg(F.count("*").alias("_rows")), "recipes")
    groups = stored(rows.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.sum("_rows").alias("group_size")), "recipe_groups")
    return rows.join(groups, "recipe").withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("_rows").cast("int")))).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("_row") == 1)).alias("kept"),
        "text_sha256")


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another's whole text, and which row of each group stays."""
    return exact_duplicates(read_documents(spark, data_dir))
