"""Text quality by a byte-level convolutional network in numpy.

A text's bytes are cut into overlapping chunks that cover all of it. Learned
filters slide over each chunk and keep their strongest answer; a small layer
turns these answers into traits of the chunk. What is missing counts too:
a chunk without ordinary words leaves filters silent. The strongest trait of
all chunks decides, so junk in one part of a long text is enough to lower its
quality. Beside each byte the filters see whether it repeats what stood
shortly before, which no filter could learn from the bytes it spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpanel.llm.common import held_out, id_and_text, plain_names, read_documents

#: Bytes that a filter sees, windows in a chunk, and the chunk's length in bytes.
WIDTH = 8
WINDOWS = 256
CHUNK = WINDOWS + WIDTH
#: A byte counts as repeated if it and its two neighbours stood up to this many bytes earlier.
REACH = 32
#: Numbers that stand for a byte (the last one says whether it is repeated), filters, and traits of a chunk.
EMBEDDING, FILTERS, TRAITS = 8, 32, 16
#: Most labelled texts that a fit reads, chosen by a hash of their ids, and most chunks of one text per pass over them.
FIT_TEXTS = 4_000
FIT_CHUNKS = 12
#: Gradient steps at least and passes at least; the larger of the two counts.
STEPS, PASSES, BATCH, RATE = 1_200, 6, 16, 3e-3
FOLDS = 5
#: Chunks that go through the network at once, about 2 MB of embedded bytes.
BLOCK = 256
#: From this score on a text counts as good.
GOOD = 0.3


def chunks_of(text: bytes) -> np.ndarray:
    """All of a text in chunks of equal length, one per row.

    Neighbours share the bytes of one filter, and the last chunk ends where
    the text ends. A text shorter than a chunk is padded with zeros.
    """
    if len(text) <= CHUNK:
        return np.frombuffer(text.ljust(CHUNK, b"\0"), np.uint8)[None]
    data = np.frombuffer(text, np.uint8)
    starts = np.arange(0, len(data) - CHUNK + WINDOWS, WINDOWS)
    starts[-1] = len(data) - CHUNK
    return np.lib.stride_tricks.sliding_window_view(data, CHUNK)[starts]


def repeated(chunks: np.ndarray) -> np.ndarray:
    """1 for each byte of the chunks that repeats the bytes shortly before it, else 0; padding never does."""
    wide = chunks.astype(np.int32)
    code = wide[:, :-2] << 16 | wide[:, 1:-1] << 8 | wide[:, 2:]
    out = np.zeros(chunks.shape, bool)
    for back in range(1, REACH + 1):
        out[:, back + 1:-1] |= code[:, back:] == code[:, :-back]
    return (out & (chunks != 0)).astype(np.float32)


class Network:
    """The fitted weights; ``score`` gives the probability of good quality."""

    def __init__(self, rng: np.random.Generator, bias: float):
        def start(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

        self.weights = {
            "bytes": rng.normal(0, 1, (256, EMBEDDING)).astype(np.float32), "filters": start(WIDTH * EMBEDDING, FILTERS),
            "traits": start(FILTERS + 1, TRAITS), "shift": np.zeros(TRAITS, np.float32),
            "out": start(TRAITS), "bias": np.array([bias], np.float32),
        }

    def embedded(self, chunks: np.ndarray) -> np.ndarray:
        seen = self.weights["bytes"][chunks]
        seen[..., -1] = repeated(chunks)
        return seen

    def strongest(self, seen: np.ndarray, where: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Each filter's strongest answer in each embedded chunk and, with ``where``, the window that gave it."""
        best, at = np.zeros((len(seen), FILTERS), np.float32), np.zeros((len(seen), FILTERS), np.int32)
        for phase in range(WIDTH):  # windows that start a filter's width apart lie side by side in memory
            answers = seen[:, phase:phase + WINDOWS].reshape(len(seen), -1, WIDTH * EMBEDDING) @ self.weights["filters"]
            if where:
                top = answers.argmax(1)
                value = np.take_along_axis(answers, top[:, None], 1)[:, 0]
                at = np.where(value > best, top * WIDTH + phase, at)
            else:
                value = answers.max(1)
            best = np.maximum(best, value)
        return best, at if where else None

    def traits(self, chunks: np.ndarray, best: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The layer's inputs and the traits of each chunk; how full the chunk is counts as an input."""
        filled = (chunks != 0).mean(1, dtype=np.float32)[:, None]
        inputs = np.concatenate([best, filled], 1)
        return inputs, np.maximum(inputs @ self.weights["traits"] + self.weights["shift"], 0)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The probability of good quality for each text."""
        chunks = [chunks_of(t) for t in texts]
        first = np.cumsum([0, *map(len, chunks)])
        rows = np.concatenate(chunks)
        found = np.concatenate([self.traits(part, self.strongest(self.embedded(part))[0])[1]
                                for part in (rows[i:i + BLOCK] for i in range(0, len(rows), BLOCK))])
        top = np.maximum.reduceat(found, first[:-1], axis=0)
        return 1 / (1 + np.exp(-np.clip(top.astype(float) @ self.weights["out"] + self.weights["bias"], -500, 500)))

    def gradient(self, texts: list[np.ndarray], good: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean logistic loss over texts given as chunks."""
        w, first = self.weights, np.cumsum([0, *map(len, texts)])[:-1]
        chunks = np.concatenate(texts)
        seen = self.embedded(chunks)
        best, at = self.strongest(seen, where=True)
        inputs, found = self.traits(chunks, best)
        top = np.maximum.reduceat(found, first, axis=0)
        error = (1 / (1 + np.exp(-np.clip(top @ w["out"] + w["bias"], -30, 30))) - good).astype(np.float32) / len(texts)
        # Only chunks with the strongest trait, and in them the strongest window of each filter, get a share.
        of = np.repeat(np.arange(len(texts)), list(map(len, texts)))
        leads = ((found == top[of]) & (found > 0)).astype(np.float32)
        into = leads / np.maximum(np.add.reduceat(leads, first, axis=0), 1)[of] * (error[:, None] * w["out"])[of]
        answers = (into @ w["traits"][:-1].T) * (best > 0)
        row, column = np.nonzero(answers)
        place = row[:, None], at[row, column][:, None] + np.arange(WIDTH)
        spread = np.zeros((len(row), FILTERS), np.float32)
        spread[np.arange(len(row)), column] = answers[row, column]
        filters = seen[place].reshape(-1, WIDTH * EMBEDDING).T @ spread
        of_bytes = (spread @ w["filters"].T).reshape(-1, EMBEDDING)
        embedded = np.stack([np.bincount(chunks[place].ravel(), part, 256) for part in of_bytes.T], 1).astype(np.float32)
        return {"bytes": embedded, "filters": filters, "traits": inputs.T @ into, "shift": into.sum(0), "out": error @ top,
                "bias": error.sum(keepdims=True)}


def fit(texts: list[bytes], good: list[int], seed: int = 0) -> Network:
    """Train on labelled texts with Adam steps.

    Each pass reads every text, long ones by chunks drawn anew from all of
    their length. Without texts every score is one half; with one class of
    them every score is near that class.
    """
    rng = np.random.default_rng(seed)
    share = (sum(good) + 0.5) / (len(good) + 1)
    model = Network(rng, float(np.log(share / (1 - share))))
    if len(set(good)) < 2:
        model.weights["out"][:] = 0
        return model
    chunks, target = [chunks_of(t) for t in texts], np.array(good, np.float32)
    mean, square = ({k: np.zeros_like(v) for k, v in model.weights.items()} for _ in range(2))
    steps = max(STEPS, PASSES * -(-len(texts) // BATCH))
    order: list[int] = []
    for step in range(1, steps + 1):
        if len(order) < BATCH:
            order += rng.permutation(len(texts)).tolist()
        now, order = order[:BATCH], order[BATCH:]
        batch = [c if len(c) <= FIT_CHUNKS else c[rng.choice(len(c), FIT_CHUNKS, False)] for c in (chunks[i] for i in now)]
        rate = RATE * min(1, step / 50) * (1 - step / (steps + 1))
        for name, change in model.gradient(batch, target[now]).items():
            mean[name] = 0.9 * mean[name] + 0.1 * change
            square[name] = 0.999 * square[name] + 0.001 * change ** 2
            model.weights[name] -= rate * (mean[name] / (1 - 0.9 ** step)) / (np.sqrt(square[name] / (1 - 0.999 ** step)) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = FIT_TEXTS) -> Network:
    """Fit on the labelled training rows: those whose id's crc32 is not divisible by five.

    ``labels`` has ``doc_id`` and ``quality`` (1: good). ``size`` bounds the
    texts that reach the fit; of an id with several labels the highest counts.
    """
    known = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"), FOLDS)).groupBy("doc_id").agg(
        F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    rows = id_and_text(docs, id_col, text_col).join(F.broadcast(known), "doc_id").select(
        F.col("text").cast("binary"), "quality").limit(size).collect()
    rows.sort()
    return fit([bytes(t) for t, _ in rows], [int(q > 0) for _, q in rows])


def with_quality(docs: DataFrame, model: Network, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Every row with its quality score, 0 to 1, in place of a column of that name; null texts score as empty ones."""
    fitted = docs.sparkSession.sparkContext.broadcast(model)
    rows, place = plain_names(docs), docs.columns.index(text_col)
    held = [i for i, c in enumerate(docs.columns) if c != score_col]
    schema = rows.withColumn("score", F.lit(0.0)).select(*[rows.columns[i] for i in held], "score").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores: list[float] = []
            texts: list[bytes] = []
            size = 0
            for text in batch.column(place):
                texts.append((text.as_py() or "").encode())
                size += len(texts[-1])
                if size > 1_000_000:
                    scores += fitted.value.score(texts).tolist()
                    texts, size = [], 0
            if texts:
                scores += fitted.value.score(texts).tolist()
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in held), pa.array(scores, pa.float64())], names=schema.names)

    return rows.mapInArrow(run, schema).toDF(*[docs.columns[i] for i in held], score_col)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's whole text with a network trained on the labelled training rows."""
    docs = read_documents(spark, data_dir)
    model = train(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet"))
    return with_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id"), FOLDS).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
