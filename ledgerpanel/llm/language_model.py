"""A hidden Markov language model over word classes.

Latent states emit word classes, and each class emits its words by their
counts in the training texts. Frequent words are classes of their own; the
others share classes by their first and last letters. Baum-Welch counts are
made partition by partition and added up, and the scaled forward recursion
gives the exact probability of a whole text.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpanel.llm.common import arrow_schema, held_out, id_and_text, read_documents, record_batches, sampled_texts, stored

FOLDS = 10
PSEUDO = 0.1
#: The token after a text's last word; no word contains white space.
END = b"\n"
STATES = 8
#: Words that are classes of their own, and classes that all others share.
OWN_CLASSES, SHARED_CLASSES = 4_000, 1_000
#: Most words whose counts every worker holds, about 20 MB; the counts of all others are joined.
HELD_WORDS = 100_000
#: Training holds the states of this many steps, and of about this many tokens, at once.
STEPS_HELD, TOKENS_HELD = 4_096, 400_000
#: The states are first told apart on a sample of this many texts, then refined on all training texts.
SAMPLE, SAMPLE_ROUNDS, FULL_ROUNDS = 1_000, 25, 2
#: Words counted or remembered in one worker before they are handed on.
REMEMBERED = 300_000


def tokens(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text with A-Z lower-cased, then the end."""
    return [*text.lower().split(), END]


def shared_class(word: bytes) -> int:
    return zlib.crc32(word[:2] + b" " + word[-2:]) % SHARED_CLASSES


class Classes(dict):
    """Word to class: frequent words have the first numbers, shared classes follow."""

    def __init__(self, frequent: list[bytes]):
        super().__init__({w: i for i, w in enumerate(frequent)})
        self.own = len(frequent)
        self.size = self.own + SHARED_CLASSES

    def __missing__(self, word: bytes) -> int:
        number = self.own + shared_class(word)
        if len(self) < REMEMBERED:
            self[word] = number
        return number

    def __reduce__(self) -> tuple:
        return Classes, (list(self)[:self.own],)


@dataclass
class HMM:
    """``start`` has the state shares at a text's first token."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray  # one row per class, one column per state

    @staticmethod
    def from_counts(start: np.ndarray, moves: np.ndarray, emits: np.ndarray) -> HMM:
        """Normalise expected counts, with a small count for all that was never seen."""
        emits = emits + 0.01 + 10 * (emits.sum(1, keepdims=True) + PSEUDO) / (emits.sum() + PSEUDO * len(emits))
        return HMM((start + 1) / (start + 1).sum(), (moves + 1) / (moves + 1).sum(1, keepdims=True), emits / emits.sum(0))

    def expect(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Baum-Welch counts (starts, moves, emissions) of whole texts, given as classes.

        All texts move forward and back together, step by step. Of very long
        texts the forward states are kept only now and then and made anew
        for the steps between, so memory does not grow with the length.
        """
        texts = sorted(texts, key=len, reverse=True)
        states, lengths = len(self.start), np.array(list(map(len, texts)))
        flat, first = np.concatenate(texts), np.cumsum(lengths) - lengths
        active = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")

        def ahead(t: int, now: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            n = active[t]
            emitted = self.emits[flat[first[:n] + t]]
            now = (np.broadcast_to(self.start, (n, states)) if now is None else now[:n] @ self.moves) * emitted
            scale = now.sum(1, keepdims=True)
            return now / scale, emitted, scale

        kept: dict[int, np.ndarray | None] = {0: None}
        now = None
        for t in range((len(active) - 1) // STEPS_HELD * STEPS_HELD):
            now, _, _ = ahead(t, now)
            if (t + 1) % STEPS_HELD == 0:
                kept[t + 1] = now
        moves, counts = np.zeros((states, states)), np.zeros((len(self.emits), states))
        back = np.ones((0, states))
        for start in sorted(kept, reverse=True):
            held, now = [], kept[start]
            for t in range(start, min(start + STEPS_HELD, len(active))):
                held.append(ahead(t, now))
                now = held[-1][0]
            shares, places = [], []
            for t in range(start + len(held) - 1, start - 1, -1):
                now, emitted, scale = held[t - start]
                if len(now) > len(back):  # texts that end here
                    back = np.concatenate([back, np.ones((len(now) - len(back), states))])
                shares.append(now * back)
                places.append(first[:len(now)] + t)
                if t:
                    seen = emitted * back / scale
                    before = held[t - start - 1][0] if t > start else kept[start]
                    moves += before[:len(now)].T @ seen
                    back = seen @ self.moves.T
            share, classes = np.concatenate(shares), flat[np.concatenate(places)]
            for state in range(states):
                counts[:, state] += np.bincount(classes, share[:, state], len(counts))
        return shares[-1].sum(0), moves * self.moves, counts

    def log10_likelihood(self, texts: list[np.ndarray]) -> np.ndarray:
        """The exact log10 probability of each text's classes, by the scaled forward recursion."""
        lengths = np.array([len(t) for t in texts])
        order = np.argsort(-lengths, kind="stable")
        flat = np.concatenate([texts[i] for i in order])
        ends = np.cumsum(lengths[order])
        at, waiting = ends - lengths[order], -np.sort(-lengths)
        total, now = np.zeros(len(texts)), np.tile(self.start, (len(texts), 1))
        for t in range(waiting[0]):
            active = int(np.searchsorted(-waiting, -t, "left"))
            now = (now[:active] @ self.moves if t else now[:active]) * self.emits[flat[at[:active] + t]]
            scale = now.sum(1, keepdims=True)
            now /= scale
            total[:active] += np.log10(scale[:, 0])
        out = np.empty(len(texts))
        out[order] = total
        return out


def in_classes(text: bytes, classes: Classes) -> np.ndarray:
    """The classes of a text's tokens."""
    return np.array(list(map(classes.__getitem__, tokens(text))), np.uint16)


def grouped(texts: Iterable[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """Texts given as classes, similar lengths together, in groups that fit the memory."""
    group, size = [], 0
    for text in sorted(texts, key=len):
        group.append(text)
        size += len(text)
        if size > TOKENS_HELD:
            yield group
            group, size = [], 0
    if group:
        yield group


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n`` over all texts, the end token included."""
    arrow = pa.schema([("word", pa.binary()), ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                counts.update(tokens(text))
                if len(counts) > REMEMBERED:
                    yield from record_batches(counts.items(), arrow, 50_000)
                    counts = Counter()
        yield from record_batches(counts.items(), arrow, 50_000)

    return texts.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int = HELD_WORDS) -> list[tuple[bytes, int]]:
    """The most frequent words with their counts, most frequent first: as many whole steps of the log count as fit in ``most``."""
    step = F.floor(F.log2("n") * 8)
    cut, held = 0, 0
    for level, words in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():  # at most 512 steps
        if held + words > most:
            cut = level + 1
            break
        held += words
    found = counts.where(step >= cut).select("word", "n").collect()
    return sorted(((bytes(w), n) for w, n in found), key=lambda x: (-x[1], x[0]))


def train(texts: DataFrame, classes: Classes) -> HMM:
    """Fit the states: on a sample first, from a random start, then on all texts of ``doc_id, text``."""
    rng = np.random.default_rng(0)
    model = HMM.from_counts(np.ones(STATES), 20 * np.eye(STATES) + 1, rng.gamma(1.0, 1.0, (classes.size, STATES)))
    sample = sampled_texts(texts, texts, SAMPLE)
    if not sample:
        return model
    groups = list(grouped(in_classes(bytes(text), classes) for text in sample))
    for _ in range(SAMPLE_ROUNDS):
        model = HMM.from_counts(*map(sum, zip(*map(model.expect, groups))))
    spark = texts.sparkSession
    known = spark.sparkContext.broadcast(classes)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [in_classes(text, known.value).tobytes() for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["classes"])

    # Stored, so that only the first round has to split the texts.
    classified = stored(texts.select("text").mapInArrow(classify, "classes binary"), "classes")
    arrow = pa.schema([("part", pa.int32()), ("i", pa.int32()), ("n", pa.list_(pa.float64()))])
    for _ in range(FULL_ROUNDS):
        shared = spark.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            now = shared.value
            sums = [np.zeros((1, STATES)), np.zeros((STATES, STATES)), np.zeros_like(now.emits)]
            for batch in batches:
                for group in grouped(np.frombuffer(text, np.uint16) for text in batch["classes"].to_pylist()):
                    for total, more in zip(sums, now.expect(group)):
                        total += more
            yield from record_batches(((part, i, row.tolist()) for part, counts in enumerate(sums)
                                       for i, row in enumerate(counts) if row.any()), arrow)

        # One row per start, state and class: the counts that come back have the size of the model.
        found = classified.mapInArrow(run, "part int, i int, n array<double>").groupBy("part", "i").agg(
            *[F.sum(F.get("n", F.lit(s))).alias(f"s{s}") for s in range(STATES)]).collect()
        sums = [np.zeros((1, STATES)), np.zeros((STATES, STATES)), np.zeros((classes.size, STATES))]
        for part, i, *row in found:
            sums[part][i] = row
        model = HMM.from_counts(sums[0][0], sums[1], sums[2])
    return model


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on nine tenths of the rows, chosen by their ids, and score them all.

    Per row: ``doc_id, held_out, n_tokens, n_known, train_tokens``, the
    unigram ``base_score`` and the model's ``score``, both log10
    probabilities of the whole text with its end. A null text is empty and
    has one token, the end. Without training rows every word is unknown.
    """
    spark = docs.sparkSession
    rows = id_and_text(docs, id_col, text_col).withColumn("text", F.col("text").cast("binary"))
    training = rows.where(~held_out(F.col("doc_id"), FOLDS))
    counts = stored(count_words(training), "word_counts")
    n_train, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    held = frequent_words(counts)
    classes = Classes([w for w, _ in held[:OWN_CLASSES]])
    model = train(training, classes)

    own = spark.sparkContext.broadcast(classes)

    def by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, sums = own.value, np.zeros((own.value.size, 2), np.int64)
        for batch in batches:
            of = np.array(list(map(known.__getitem__, batch["word"].to_pylist())), np.int64)
            np.add.at(sums, of, np.stack([batch["n"].to_numpy(), np.ones(len(of), np.int64)], 1))
        yield from record_batches(((i, int(n), int(v)) for i, (n, v) in enumerate(sums) if v),
                                  pa.schema([("i", pa.int32()), ("n", pa.int64()), ("v", pa.int64())]))

    mass = np.full(classes.size, PSEUDO)
    for i, n, v in counts.mapInArrow(by_class, "i int, n long, v long").groupBy("i").agg(F.sum("n"), F.sum("v")).collect():
        mass[i] = n + PSEUDO * (v + (i >= classes.own))  # a shared class keeps room for one unknown word
    shared = spark.sparkContext.broadcast((held, classes, model, np.log10(mass)))
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {kind}, n_tokens long, n_known long, held_score double, class_score double, rare array<binary>"
    arrow = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, known, hmm, log_mass = shared.value
        place = {w: i for i, (w, _) in enumerate(words)}
        log_count = np.array([log10(n + PSEUDO) for _, n in words] + [0.0])
        class_of = np.array([known[w] for w, _ in words] + [0], np.int32)
        rare_place = len(words)
        for batch in batches:
            found, out = [], []
            for row, doc_id, text in zip(*(batch[c].to_pylist() for c in ("row", "doc_id", "text"))):
                here = tokens(text)
                at = np.array([place.get(w, rare_place) for w in here], np.int32)
                of = class_of[at]
                rare_at = np.flatnonzero(at == rare_place).tolist()
                rare = [here[i] for i in rare_at]
                of[rare_at] = [known.own + shared_class(w) for w in rare]
                found.append(of)
                out.append((row, doc_id, len(here), len(here) - len(rare), float(log_count[at].sum()), -float(log_mass[of].sum()), rare))
            likely = hmm.log10_likelihood(found)
            yield from record_batches(((*o[:5], o[5] + float(x), o[6]) for o, x in zip(out, likely)), arrow)

    scored = stored(rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(run, schema), "class_scores")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row").agg(
        F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(PSEUDO))).alias("rare_score"))
    counted = F.col("held_score") + F.coalesce("rare_score", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", held_out(F.col("doc_id"), FOLDS).alias("held_out"), "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), F.lit(n_train).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * log10(n_train + PSEUDO * (n_words + 1))).alias("base_score"),
        (counted + F.col("class_score")).alias("score"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_texts(read_documents(spark, data_dir))
