"""Helpers shared by the text operators: reading documents, cutting lineage, identifying rows."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerpanel.session import fresh_dir


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` into a new folder of the shared checkpoint area and read it back.

    Later steps then start from files that every executor can read, so the
    loss of an executor never repeats the work before this point.
    """
    path = fresh_dir(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the text of each row, named ``doc_id`` and ``text``; a null text is empty."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def plain_names(docs: DataFrame) -> DataFrame:
    """``docs`` with its columns named c0, c1 and so on: in expressions Spark takes a dot in a name for a field."""
    return docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])


def any_names(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let an operator that returns the columns it gets take any column names.

    Inside it only the id and the text keep a name of their own, so names
    with dots and names that the operator uses itself do no harm.
    """
    @wraps(operator)
    def run(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: object) -> DataFrame:
        inner = {id_col: "doc_id", text_col: "text"}
        renamed = docs.toDF(*[inner.get(name, f"c{i}") for i, name in enumerate(docs.columns)])
        return operator(renamed, "doc_id", "text", **options).toDF(*docs.columns)

    return run


def row_key(*cols: Column) -> Column:
    """A 128-bit key of a row's values, as two longs that are never null."""
    return F.struct(F.xxhash64(*cols).alias("a"), F.xxhash64(F.lit(1), *cols).alias("b"))


def held_out(doc_id: Column, folds: int) -> Column:
    """True for the rows kept out of training: crc32 of the id as text is divisible by ``folds``.

    A null id counts as the empty text.
    """
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == 0


def sampled_texts(rows: DataFrame, ids: DataFrame, size: int) -> list[str]:
    """The texts of ``rows`` whose ``doc_id`` is among the ``size`` ids with the least hashes.

    ``size`` bounds both what is broadcast and what is read here.
    """
    chosen = ids.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    return [text for text, in rows.join(F.broadcast(chosen), "doc_id", "left_semi").select("text").limit(size).collect()]


def ascii_lower(text: Column) -> Column:
    """``text`` with only the letters A-Z lower-cased; ASCII texts take the fast path."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def arrow_schema(schema: str) -> pa.Schema:
    """The Arrow schema of a Spark DDL string."""
    return to_arrow_schema(T.StructType.fromDDL(schema))


def record_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 5000) -> Iterator[pa.RecordBatch]:
    """Pack row tuples into Arrow batches of at most ``size`` rows."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def tokenizer_file(path: str | None, name: str) -> bytes:
    """A vocabulary file's bytes: the file at ``path``, or ``name`` in the folder TOKENIZER_DIR.

    Read once where the job is planned and broadcast from there: a
    vocabulary has a fixed size of about a megabyte.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()
