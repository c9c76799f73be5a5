"""Whitening, importance resampling and quality scores against brute-force versions. All texts and vectors are made up."""

from __future__ import annotations

import hashlib
import math
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerpanel.llm import common, importance, quality, whitening


@pytest.mark.parametrize("values", [
    np.linspace(1, 100, 24),
    np.r_[5 + np.arange(8) * 1e-9, np.linspace(6, 7, 12), np.full(4, 90.0)],  # close and equal eigenvalues
    np.r_[np.zeros(4), np.ones(20)],
])
def test_refined_eigenvectors_reach_double_precision(values):
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(24, 24)))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, axes = whitening.refine(matrix, np.linalg.eigh(matrix.astype(np.float32))[1])
    assert np.abs(axes.T @ axes - np.eye(24)).max() < 1e-14
    assert np.abs(matrix @ axes - axes * found).max() < 1e-14 * 100
    assert np.allclose(found, np.sort(values)[::-1], atol=1e-12)


def _vectors(spark):
    rng = np.random.default_rng(1)
    good = rng.normal(size=(60, 5)) * [1, 2, 3, 4, 5]
    rows = [(i, v.tolist()) for i, v in enumerate(good)]
    rows += [(100 + i, good[0].tolist()) for i in range(40)]  # copies weigh nothing
    odd = [(200, None), (201, [1.0, None, 1.0, 1.0, 1.0]), (202, [float("nan")] * 5), (203, [float("inf")] * 5), (204, []),
           (205, [1.0, 2.0]), (None, good[1].tolist()), (3, good[3].tolist())]
    return rows, spark.createDataFrame([(i, v, 0, "x") for i, v in rows + odd], "vec_id long, v array<double>, n int, component string")


def test_whitened_components_match_a_plain_eigendecomposition(spark):
    rows, table = _vectors(spark)
    out = whitening.whiten(table, vector_col="v", components=4).toPandas()
    x = np.floor(64 * np.array([v for _, v in rows])).astype(int) + 1_000_000
    points = np.unique(x, axis=0)
    n, sums = len(points), points.sum(0)
    away = points - sums / n
    values, axes = np.linalg.eigh(away.T @ away / n)
    assert len(out) == 4 * (len(rows) + 2) and set(out.n) == {n} and out.identity_error.max() < 1e-9
    found = out[out.vec_id.notna() & (out.vec_id != 3)].set_index(["vec_id", "component"])
    for i, (vec_id, _) in enumerate(rows):
        if vec_id == 3:
            continue
        for c in range(1, 5):
            r = found.loc[(vec_id, c)]
            assert r.deviation == ((n * x[i] - sums) ** 2).sum()
            assert abs(r.whitened) == pytest.approx(abs((x[i] - sums / n) @ axes[:, -c]) / values[-c] ** 0.5, abs=1e-9)
            assert r.explained == pytest.approx(values[-c] / values.sum())


def test_whitening_without_usable_or_differing_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).collect() == []
    flat = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0])], schema)).collect()
    assert [r.component for r in flat] == [1, 1]  # the second entry never differs


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _features(text):
    words = WORD.findall((text or "").translate(UPPER))
    return len(words), [zlib.crc32(f.encode()) % importance.BUCKETS for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def test_resampling_equals_sorting_all_scores(spark):
    rng = np.random.default_rng(2)
    words = ["Älpha", "béta", "c3", "ÉÈ", "x", "the", "of", "naïve", "zz9", "ÿ"]
    texts = {i: "-".join(rng.choice(words, rng.integers(0, 60))) for i in range(300)}
    texts |= {1000: None, 1001: "", 1002: "one", 1003: "the\x00of\t" * 30_000}
    target = ["the of the naïve", None, "The OF"]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in texts.items()], "doc_id long, text string, score int, rank int")
    out = {r.doc_id: r for r in importance.resample(docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()}
    corpus, aim = np.zeros(importance.BUCKETS), np.zeros(importance.BUCKETS)
    for total, group in ((corpus, texts.values()), (aim, target)):
        for t in group:
            np.add.at(total, _features(t)[1], 1)
    gain = [math.floor(1000 * math.log((t + 1) * (corpus.sum() + 10_000) / ((s + 1) * (aim.sum() + 10_000)))) for s, t in zip(corpus, aim)]
    scores = {}
    for i, t in texts.items():
        n_words, found = _features(t)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        scores[i] = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        assert (out[i].n_words, out[i].n_features, out[i].weight, out[i].score) == (n_words, len(found), weight, scores[i])
    able = sorted((i for i in texts if out[i].n_words >= 20), key=lambda i: (-scores[i], i))
    ranks = {i: n for n, i in enumerate(able[:len(able) // 4], 1)}
    assert {i: r["rank"] for i, r in out.items() if r["rank"]} == ranks


def test_ties_go_by_the_smaller_id_and_equal_rows_are_drawn_up_to_the_count(spark):
    ids = [5, 3, 9, 3, 3, 7, None, 1]
    scored = spark.createDataFrame([(i, 30, 1, 0, 8) for i in ids], "doc_id long, n_words long, n_features long, weight long, score long")
    out = importance.draw(common.stored(scored, "test"), percent=50).collect()
    assert sorted((r["rank"], r.doc_id) for r in out if r["rank"]) == [(1, 1), (2, 3), (3, 3), (4, 3)] and len(out) == 8
    assert {r["rank"] for r in importance.draw(scored, percent=1).collect()} == {None}
    everyone = importance.draw(common.stored(scored, "test"), percent=100).collect()
    assert sorted((r["rank"], r.doc_id or 99) for r in everyone)[-1] == (8, 99)


def test_resampling_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resample(docs, docs.select("text")).collect() == []


def test_chunks_cover_the_whole_text():
    rng = np.random.default_rng(3)
    for n in (0, 1, quality.CHUNK, quality.CHUNK + 1, quality.CHUNK + quality.WINDOWS, 5_000):
        text = rng.integers(1, 256, n, dtype=np.uint8)
        seen = {window.tobytes() for chunk in quality.chunks_of(text.tobytes())
                for window in np.lib.stride_tricks.sliding_window_view(chunk, quality.WIDTH)}
        assert all(text[i:i + quality.WIDTH].tobytes() in seen for i in range(n - quality.WIDTH + 1))


def test_quality_gradient_equals_finite_differences():
    model = quality.Network(np.random.default_rng(4), 0.1)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    texts, good = [b"some words here, " * 3, b"XX | " * 90, b"abc " * 200], np.array([1.0, 0.0, 1.0])
    change = model.gradient([quality.chunks_of(t) for t in texts], good)

    def loss() -> float:
        p = model.score(texts)
        return -np.mean(np.log(np.where(good == 1, p, 1 - p)))

    for name, place in (("filters", (3, 5)), ("filters", (40, 9)), ("traits", (2, 3)), ("shift", (1,)), ("out", (4,)), ("bias", (0,)),
                        ("bytes", (ord("e"), 2))):
        weight = model.weights[name]
        before = weight[place]
        weight[place] = before + 1e-3
        up = loss()
        weight[place] = before - 1e-3
        down = loss()
        weight[place] = before
        assert change[name][place] == pytest.approx((up - down) / 2e-3, abs=2e-3)


def _text(rng, junk):
    words = ["".join(rng.choice(list("aeioudlnrst"), rng.integers(2, 8))) for _ in range(rng.integers(60, 200))]
    if junk == 1:
        return " | ".join(words)
    if junk == 2:
        return " ".join(w for word in words[:12] for w in [word] * 15)
    return " ".join(words) + "."


def test_quality_of_texts_held_out(spark):
    rng = np.random.default_rng(5)
    kinds = rng.choice([0, 0, 0, 1, 2], 500)
    rows = [(i, _text(rng, k), "x") for i, k in enumerate(kinds)] + [(1000, None, "x"), (1001, "", "x"), (1001, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(k == 0)) for i, k in enumerate(kinds)] + [(1000, None), (5000, 1)], "doc_id long, quality int")
    out = quality.with_quality(docs, quality.train(docs, labels)).toPandas()
    assert list(out.columns) == ["doc_id", "text", "score"] and len(out) == len(rows) and out.score.between(0, 1).all()
    assert out[out.doc_id > 999].score.nunique() == 1  # null and empty texts score alike
    held = [i for i in range(500) if zlib.crc32(str(i).encode()) % 5 == 0]
    good = out.set_index("doc_id").score.loc[held] >= quality.GOOD
    assert np.mean(good.values == (kinds[held] == 0)) > 0.95


def test_quality_without_texts_or_with_one_class(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    none = docs.where(F.lit(False))
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.with_quality(docs, quality.train(docs, labels)).first().score == 0.5
    assert quality.with_quality(none, quality.train(none, labels)).collect() == []
    assert quality.fit([b"x"] * 9, [1] * 9).score([b"y"])[0] == pytest.approx(0.95)
