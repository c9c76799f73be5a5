"""Toxicity scores from positive-unlabelled learning.

Only toxic examples are certain; the rest of the corpus is a mixture. The
classifier therefore never sees negative examples. It minimises the
non-negative risk estimator: with the share of toxic texts as class prior p,
the loss on the negatives is that on the unlabelled texts as negatives less
p times that on the toxic texts as negatives, and never below zero.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpanel.llm.common import arrow_schema, held_out, id_and_text, plain_names, read_documents, sampled_texts

WORD = re.compile(r"\w+")
#: Words share the feature of their first letters, which catches inflected and compound forms.
STEM = 5
#: Most toxic and most unlabelled texts that a fit reads, chosen by a hash of their ids.
FIT_TOXIC, FIT_UNLABELLED = 4_000, 8_000
#: Features kept for the fit: those that toxic texts have most significantly more often.
FIT_FEATURES = 1_000
LEAST_SIGNIFICANCE = 5.0
STEPS, RATE, WEIGHT_DECAY = 300, 0.05, 3e-5
FOLDS = 5


def features(text: str) -> set[str]:
    """The distinct lower-case words of a text and, marked with ``*``, the stems of longer ones."""
    words = set(WORD.findall(text.lower()))
    return words | {w[:STEM] + "*" for w in words if len(w) > STEM}


class Model:
    """Linear weights of features; the score is the logistic of their sum."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias

    def score(self, text: str) -> float:
        total = self.bias + sum(map(self.weights.__getitem__, self.weights.keys() & features(text)))
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def _select(toxic: list[str], unlabelled: list[str]) -> list[str]:
    """The features whose share among toxic texts most significantly exceeds that among the others."""
    in_toxic = Counter(f for text in toxic for f in features(text))
    names = sorted(f for f, n in in_toxic.items() if n > 2)
    if not names:
        return []
    known = set(names)
    in_others = Counter(f for text in unlabelled for f in known & features(text))
    p, u = (np.array([c[f] for f in names], float) for c in (in_toxic, in_others))
    n_p, n_u = len(toxic), max(1, len(unlabelled))
    share = (p + u) / (n_p + n_u)
    z = (p / n_p - u / n_u) / np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / n_p + 1 / n_u))
    return [names[i] for i in np.argsort(-z, kind="stable")[:FIT_FEATURES] if z[i] >= LEAST_SIGNIFICANCE]


def fit(toxic: list[str], unlabelled: list[str], prior: float) -> Model:
    """Fit the non-negative positive-unlabelled risk with logistic loss by full gradient steps.

    Without toxic texts or telling features, every text scores the prior.
    """
    prior = float(np.clip(prior, 1e-4, 0.9))
    bias = float(np.log(prior / (1 - prior)))
    names = _select(toxic, unlabelled) if toxic and unlabelled else []
    if not names:
        return Model({}, bias)
    column = {f: i for i, f in enumerate(names)}

    def matrix(texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), len(names) + 1), np.float32)
        out[:, -1] = 1
        for row, text in enumerate(texts):
            out[row, [column[f] for f in column.keys() & features(text)]] = 1
        return out

    x_p, x_u = matrix(toxic), matrix(unlabelled)
    w = np.zeros(len(names) + 1, np.float32)
    w[-1] = bias
    mean = square = np.zeros_like(w)
    for step in range(1, STEPS + 1):
        s_p, s_u = (1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) for x in (x_p, x_u))
        as_negative = -np.log(1 - s_u + 1e-9).mean() + prior * np.log(1 - s_p + 1e-9).mean()
        negative_part = x_u.T @ s_u / len(x_u) - prior * (x_p.T @ s_p) / len(x_p)
        if as_negative < 0:  # the estimate has gone below any true risk: step back out of the overfit
            grad = -negative_part
        else:
            grad = negative_part - prior * (x_p.T @ (1 - s_p)) / len(x_p)
        grad[:-1] += WEIGHT_DECAY * w[:-1]
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad ** 2
        w -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return Model(dict(zip(names, w[:-1].tolist())), float(w[-1]))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Model:
    """Fit on the training rows: those whose id's crc32 is not divisible by five.

    ``labels`` has ``doc_id`` and ``toxic``. Confirmed toxic texts and a
    sample of all training texts, both of bounded size, go to the fit; the
    prior is the toxic share of all training labels.
    """
    rows = id_and_text(docs, id_col, text_col).where(~held_out(F.col("doc_id"), FOLDS))
    known = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"), FOLDS)).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    share = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0]

    return fit(sampled_texts(rows, known.where("toxic = 1"), FIT_TOXIC), sampled_texts(rows, rows, FIT_UNLABELLED), share or 0.0)


def with_scores(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "score",
                keep: bool = True) -> DataFrame:
    """Every row with its toxicity score, 0 to 1; null texts score as empty ones.

    With ``keep=False`` only rows that score under 0.5 return, with their own
    columns alone.
    """
    fitted = docs.sparkSession.sparkContext.broadcast(model)
    rows, place = plain_names(docs), docs.columns.index(text_col)
    held = [i for i, c in enumerate(docs.columns) if not keep or c != score_col]
    columns = [rows.columns[i] for i in held] + ["score"] * keep
    schema = rows.withColumn("score", F.lit(0.0)).select(*columns).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = fitted.value.score
        for batch in batches:
            scores = pa.array([score(t or "") for t in batch.column(place).to_pylist()], pa.float64())
            if keep:
                yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in held), scores], names=columns)
            else:
                yield batch.filter(pc.less(scores, 0.5))

    return rows.mapInArrow(run, schema).toDF(*[docs.columns[i] for i in held], *[score_col] * keep)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's whole text with a model of the training rows."""
    docs = read_documents(spark, data_dir)
    model = train(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet"))
    return with_scores(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id"), FOLDS).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
