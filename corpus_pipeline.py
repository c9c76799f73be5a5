"""Turn a raw document table into packed training sequences.

Each stage works on all rows that the one before it kept:

1. drop toxic documents;
2. drop lines that many documents share, except in one of them;
3. keep one document of each group of near-duplicates;
4. mask secrets;
5. tokenise and pack what is left into sequences of 2048 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpanel.llm.common import read_documents, stored
from ledgerpanel.llm.line_dedup import drop_shared_lines
from ledgerpanel.llm.near_dedup import drop_near_duplicates
from ledgerpanel.llm.packing import pack_corpus
from ledgerpanel.llm.secrets import mask_secrets
from ledgerpanel.llm.toxicity import train, with_scores


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` of the changed texts, where the table has that column."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length(F.coalesce("text", F.lit(""))).cast(docs.schema["n_chars"].dataType))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score under 0.5; the labels are those of the folder's ``labels`` table."""
    return with_scores(docs, train(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")), keep=False)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines of 40 characters or more that at least five of them share."""
    return _recounted(drop_shared_lines(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose three-word-shingle fingerprints link at three bits or fewer."""
    return drop_near_duplicates(docs, words_per_shingle=3, max_bits=3)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with passwords, keys and tokens masked."""
    return _recounted(mask_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every token of the documents, placed in sequences."""
    return pack_corpus(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near dedup", drop_copies),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; each result is stored before the next stage reads it."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
