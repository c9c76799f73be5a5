"""Whitening of embedding vectors: uncorrelated components of equal variance.

The covariance is summed over partitions. Its eigenvectors are first found in
single precision and then corrected by the matrix-multiplication iterations
of Ogita and Aishima in extended precision. Eigenvalues that lie too close
together for such a correction form clusters; a small eigenproblem within
each cluster turns its vectors into place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpanel.llm.common import arrow_schema, stored

#: Entries are rounded down to this fraction; the offset keeps the numbers positive.
STEPS, OFFSET = 64, 1_000_000
#: Entries from this size on are taken for damage, as infinite ones are.
LARGEST = 2.0 ** 40
COMPONENTS = 16
#: Corrections at most; two to four suffice from single precision.
ROUNDS = 12
#: Columns of a matrix that one row carries while partial sums are added up.
WIDE = 64


@dataclass
class Whitening:
    """What projects a vector: exact sums of the fit, unit eigenvectors in columns, and their eigenvalues."""

    n: int
    sums: np.ndarray
    vectors: np.ndarray
    values: np.ndarray
    total: float

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """The sum of (n x - S)^2 of each row; null where it does not fit a long."""
        away = self.n * x - self.sums
        size = (away.astype(float) ** 2).sum(1)
        exact = (away * away).sum(1)
        return [int(e) if s < 9.2e18 else None for e, s in zip(exact, size)]

    def project(self, x: np.ndarray) -> np.ndarray:
        return (self.n * x - self.sums) / self.n @ (self.vectors / np.sqrt(self.values))


def clean_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id, x`` of the rows whose vector has only finite entries, as whole numbers of steps."""
    vector = F.col(vector_col)
    usable = F.size(vector) > 0
    usable &= F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < LARGEST))  # NaN is above every number
    return rows.select(F.col(id_col).alias("vec_id"), F.when(usable, F.transform(
        vector, lambda c: F.floor(c.cast("double") * STEPS).cast("long") + OFFSET)).alias("x")).where(F.col("x").isNotNull())


def _matrix(column: pa.Array) -> np.ndarray:
    """A batch's list column as one matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def covariance(points: DataFrame, n: int, dimension: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The mean outer product of ``centred(x)`` over the ``n`` rows of ``points``.

    Every task hands on one matrix, cut into rows of at most 64 columns, and
    Spark adds these up; the driver gets a single matrix.
    """
    schema = "i int, block int, part array<double>"
    arrow = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimension, -(-dimension // WIDE) * WIDE))
        for batch in batches:
            if len(batch):
                x = centred(_matrix(batch["x"]))
                total[:, :dimension] += x.T @ x
        blocks = total.shape[1] // WIDE
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.arange(dimension, dtype=np.int32), blocks)),
            pa.array(np.tile(np.arange(blocks, dtype=np.int32), dimension)),
            pa.array(list(total.reshape(-1, WIDE)), arrow.field("part").type)], schema=arrow)

    found = points.select("x").mapInArrow(run, schema).groupBy("i", "block").agg(
        *[F.sum(F.get("part", F.lit(j))).alias(f"s{j}") for j in range(WIDE)]).collect()
    out = np.zeros((dimension, -(-dimension // WIDE) * WIDE))
    for i, block, *part in found:
        out[i, block * WIDE:(block + 1) * WIDE] = part
    return out[:, :dimension] / n


def refine(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Correct approximate eigenvectors (columns) of a symmetric matrix; the eigenvalues fall.

    Each round needs only matrix products. Two vectors whose eigenvalues are
    closer than the present error cannot be told apart by their quotient;
    they are made orthogonal and then turned by an eigenproblem of their
    cluster's own size, taken about its middle so that no digits cancel.
    """
    a = matrix.astype(np.longdouble)
    x = vectors.astype(np.longdouble)
    size = np.abs(a).sum(1).max()
    last = np.inf
    for _ in range(ROUNDS):
        lack = np.eye(len(a), dtype=np.longdouble) - x.T @ x
        seen = x.T @ a @ x
        values = np.diag(seen) / (1 - np.diag(lack))
        error = 2 * (np.linalg.norm((seen - np.diag(np.diag(seen))).astype(float)) + float(size) * np.linalg.norm(lack.astype(float)))
        apart = values[None] - values[:, None]
        far = np.abs(apart) > error
        x = x + x @ np.where(far, (seen + values * lack) / np.where(far, apart, 1), lack / 2)
        order = np.argsort(-values, kind="stable")
        x, values = x[:, order], values[order]
        edges = np.flatnonzero(values[:-1] - values[1:] > error) + 1
        for cluster in np.split(np.arange(len(a)), edges):
            if len(cluster) > 1:
                part = x[:, cluster]
                middle = values[cluster].mean()
                inside = part.T @ (a @ part - middle * part)
                turn = np.linalg.eigh(((inside + inside.T) / 2).astype(float))[1][:, ::-1]
                x[:, cluster] = part @ turn
        if error >= last / 2 and error < 1e-9 * float(size):  # rounding is all that is left
            break
        last = error
    x /= np.sqrt((x * x).sum(0))
    values = ((a @ x) * x).sum(0)
    order = np.argsort(-values, kind="stable")
    return values[order].astype(float), x[:, order].astype(float)


def fit(vectors: DataFrame, components: int = COMPONENTS) -> tuple[Whitening | None, float | None]:
    """Fit on each distinct ``x`` once; also the largest error of the whitened vectors' covariance.

    The vectors must have one length. Directions in which they do not differ
    have no component. Without vectors, or if all are equal, there is no fit.
    """
    points = stored(vectors.select("x").distinct(), "distinct_vectors")
    dimension = points.select(F.max(F.size("x"))).first()[0]
    if dimension is None:
        return None, None
    schema = "i int, s long, n long"
    arrow = arrow_schema(schema)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, n = np.zeros(dimension, np.int64), 0
        for batch in batches:
            if len(batch):
                sums, n = sums + _matrix(batch["x"]).sum(0), n + len(batch)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dimension, dtype=np.int32)), pa.array(sums),
                                          pa.array(np.full(dimension, n))], schema=arrow)

    found = sorted(points.mapInArrow(add, schema).groupBy("i").agg(F.sum("s"), F.sum("n")).collect())
    n, sums = found[0][2], np.array([s for _, s, _ in found], np.int64)
    matrix = covariance(points, n, dimension, partial(_away, n, sums))
    rough = np.linalg.eigh(matrix.astype(np.float32))[1]
    values, axes = refine(matrix, rough)
    held = min(components, int((values > 1e-12 * max(values[0], 1e-300)).sum()) if values[0] > 0 else 0)
    if not held:
        return None, None
    model = Whitening(n, sums, axes[:, :held], values[:held], float(np.trace(matrix)))
    whitened = covariance(points, n, held, model.project)
    return model, float(np.abs(whitened - np.eye(held)).max())


def _away(n: int, sums: np.ndarray, x: np.ndarray) -> np.ndarray:
    return (n * x - sums) / n


def whiten(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """The leading whitened components of every usable vector, one row per vector and component.

    Rows whose vector is null, empty or holds a null, non-finite or absurdly
    large entry have no result. If lengths differ, the most common one counts
    (the longer of two) and the other vectors have no result either. Repeated
    rows each keep theirs. Columns: ``vec_id, component, n, deviation,
    whitened, explained, identity_error``.
    """
    kind = rows.schema[id_col].dataType.simpleString()
    schema = (f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    vectors = clean_vectors(rows, id_col, vector_col)
    lengths = vectors.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return rows.sparkSession.createDataFrame([], schema)
    vectors = vectors.where(F.size("x") == lengths["length"])
    model, error = fit(vectors, components)
    if model is None:
        return rows.sparkSession.createDataFrame([], schema)
    shared = rows.sparkSession.sparkContext.broadcast(model)
    arrow = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        held = len(fitted.values)
        for batch in batches:
            if len(batch):
                x = _matrix(batch["x"])
                each = np.repeat(np.arange(len(x)), held)
                yield pa.RecordBatch.from_arrays([
                    batch["vec_id"].take(pa.array(each)).cast(arrow.field("vec_id").type),
                    pa.array(np.tile(np.arange(1, held + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), fitted.n)), pa.array(fitted.deviations(x), pa.int64()).take(pa.array(each)),
                    pa.array(fitted.project(x).ravel()), pa.array(np.tile(fitted.values / fitted.total, len(x))),
                    pa.array(np.full(len(each), error))], schema=arrow)

    return vectors.mapInArrow(run, schema)


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen whitened components of every usable row of the embeddings table."""
    return whiten(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"))
