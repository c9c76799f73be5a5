"""Importance resampling: draw the documents that look most like a target text collection.

Words and word pairs fall into hash buckets. A bucket's gain tells how much
more of the target than of the corpus it holds; one array of all gains
scores every document. Adding Gumbel noise to the scores and taking the
highest ones draws without replacement in proportion to the weights. The
lowest score drawn is found by exact counts over the stored scores, never by
sorting all documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpanel.llm.common import arrow_schema, id_and_text, read_documents, stored

BUCKETS = 10_000
#: Documents with fewer words are never drawn; of the others this share (in percent) is.
LEAST_WORDS, PERCENT = 20, 25
SEED = 7
#: A counting job halves the range this many times at once.
HALVINGS = 4
#: Letters and digits, A-Z as a-z, and all bytes of non-ASCII characters; anything else parts words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def buckets(text: bytes) -> tuple[int, np.ndarray]:
    """The number of words of a UTF-8 text, and the bucket of each word and of each pair of neighbours."""
    words = text.translate(WORD_BYTES).split()
    single = list(map(crc32, words))
    # crc32 goes on from where it stood, so a pair needs only the space and its second word.
    spaced = map(crc32, repeat(b" "), single)
    pairs = map(crc32, words[1:], spaced)
    return len(words), np.array([*single, *pairs], np.int64) % BUCKETS


def bucket_counts(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket; at most one row per bucket reaches the driver."""
    schema = "bucket int, n long"
    arrow = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch[0]:
                total += np.bincount(buckets((text.as_py() or "").encode())[1], minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(total[found])], schema=arrow)

    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in texts.select(text_col).mapInArrow(run, schema).groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of the smoothed shares of each bucket in the target and in the corpus, rounded down."""
    all_corpus, all_target = float(corpus.sum()) + len(corpus), float(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(doc_id: object, seed: int = SEED) -> int:
    """Gumbel noise in thousandths, the same for an id in every run; a null id counts as the empty text."""
    h = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def score(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)
    schema = f"doc_id {docs.schema[id_col].dataType.simpleString()}, n_words long, n_features long, weight long, score long"
    arrow = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = shared.value
        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            rows = []
            for doc_id, text in zip(ids, batch["text"]):
                n_words, found = buckets(text.as_py().encode())
                weight = int(gain[found].sum()) // len(found) if n_words else 0
                rows.append((n_words, len(found), weight, weight + noise(doc_id)))
            if rows:
                yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(arrow.field("doc_id").type), *map(pa.array, zip(*rows))], schema=arrow)

    return id_and_text(docs, id_col, text_col).mapInArrow(run, schema)


def highest(rows: DataFrame, value: Callable[[], Column], wanted: int) -> tuple[int, int]:
    """The largest cutoff with at least ``wanted`` rows at or above it, and how many rows are above it.

    The range of the whole numbers that ``value`` gives is halved until one
    is left; each job counts the rows from several midpoints on. ``rows``
    holds ``wanted`` rows at least, one at least.
    """
    low, high = rows.agg(F.min(value()), F.max(value())).first()
    above = 0
    while low < high:  # the cutoff is in low..high, and ``above`` rows are over high
        steps = 1 << HALVINGS
        marks = sorted({low + (high - low) * i // steps + 1 for i in range(steps)})
        marks = [m for m in marks if low < m <= high]
        counts = rows.agg(*[F.count(F.when(value() >= m, 1)) for m in marks]).first()
        for mark, count in reversed(list(zip(marks, counts))):
            if count >= wanted:
                low = mark
                break
            high, above = mark - 1, count
    return low, above


def draw(scored: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """Add ``rank`` to stored scores: 1 for the highest one drawn, null for rows that are not drawn.

    Rows with ``least_words`` words take part, and ``percent`` of them,
    rounded down, are drawn. Equal scores go by the smaller id, which must be
    a whole number; null ids come last, and of equal rows any may be drawn.
    """
    fits = F.col("n_words") >= least_words
    able = scored.where(fits)
    wanted = able.count() * percent // 100
    if not wanted:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    cutoff, above = highest(able, lambda: F.col("score"), wanted)
    tied = able.where(F.col("score") == cutoff)
    last_id = None
    if tied.where("doc_id IS NOT NULL").count() > wanted - above:
        last_id = -highest(tied.where("doc_id IS NOT NULL"), lambda: -F.col("doc_id"), wanted - above)[0]
    inside = F.lit(True) if last_id is None else F.coalesce(F.col("doc_id") <= last_id, F.lit(False))
    drawn = fits & ((F.col("score") > cutoff) | ((F.col("score") == cutoff) & inside))
    order = F.desc("score"), F.asc_nulls_last("doc_id")
    spark = scored.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Stored, so that rows keep their partition and place while they are counted and numbered.
    chosen = stored(scored.where(drawn).repartitionByRange(parts, *order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")), "drawn")
    pieces = sorted(chosen.groupBy("part").agg(F.min("place"), F.count("*")).collect())  # one row per partition
    starts, before = [], 0
    for part, first, n in pieces:
        starts.append((part, before + 1 - first))
        before += n
    starts = spark.createDataFrame(starts, "part int, start long")
    rank = F.col("place") + F.col("start")
    ranked = chosen.join(F.broadcast(starts), "part").select(*scored.columns, F.when(rank <= wanted, rank).alias("rank"))
    return ranked.unionByName(scored.where(~drawn).withColumn("rank", F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             target_text_col: str = "text") -> DataFrame:
    """Draw from ``docs`` towards the texts of ``target``: ``doc_id, n_words, n_features, weight, score, rank`` of every row.

    Null texts have no words, weigh 0 and are never drawn. With an empty
    target the rarest features of the corpus weigh most.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, target_text_col))
    return draw(stored(score(docs, gains, id_col, text_col), "importance"))


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a quarter of the documents, chosen towards the benchmark texts."""
    target = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return resample(read_documents(spark, data_dir), target).drop("n_words")
