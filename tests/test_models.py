"""Model properties: hand-worked preparer, brute-force nearest neighbours, planted coefficients."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerpanel.operators import forecast as fc
from ledgerpanel.operators import models as m
from ledgerpanel.operators.features import FeaturePreparer
from ledgerpanel.operators.models import knn_classify


def test_preparer_hand_worked(spark):
    df = spark.createDataFrame(
        [(1.0, "b"), (2.0, "a"), (None, None), (4.0, "b"), (100.0, "a")], "x double, c string"
    )
    prep = FeaturePreparer(["x"], ["c"]).fit(df)
    got = [r["features"] for r in prep.transform(df, keep=[]).collect()]
    assert [f[0] for f in got] == pytest.approx([-1.0, -0.5, 0.0, 0.5, 48.5])
    assert prep.modes["c"] == "a" and prep.categories["c"] == ["a", "b"]
    unseen = prep.transform(spark.createDataFrame([(1.0, "z")], "x double, c string"), keep=[]).first()["features"]
    assert unseen[1:] == [0.0, 0.0]


def test_preparer_matches_numpy_on_panel(spark, test_data_dir):
    from ledgerpanel.plans.panel import stored_panel

    panel = stored_panel(spark, os.path.join(test_data_dir, "sf0.001"))
    prep = FeaturePreparer(["Revenues", "market_cap"], []).fit(panel)
    vals = np.array([r["Revenues"] for r in panel.select("Revenues").collect()], dtype=float)
    present = vals[~np.isnan(vals)]
    med = np.percentile(present, 50)
    filled = np.where(np.isnan(vals), med, vals)
    assert prep.medians["Revenues"] == pytest.approx(med)
    assert prep.q1["Revenues"] == pytest.approx(np.percentile(filled, 25))
    assert prep.q3["Revenues"] == pytest.approx(np.percentile(filled, 75))


def test_knn_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    # Made-up points: 120 training rows and 30 test rows in 6 dimensions.
    train = [(i, rng.normal(size=6).tolist(), int(rng.integers(0, 2))) for i in range(120)]
    test = [(1000 + i, rng.normal(size=6).tolist(), 0) for i in range(30)]
    schema = "id long, features array<double>, target int"
    tr, te = spark.createDataFrame(train, schema), spark.createDataFrame(test, schema)
    got = {r["id"]: r["probability"] for r in knn_classify(tr, te, ["id"], 5).collect()}
    x = np.array([t[1] for t in train])
    y = np.array([t[2] for t in train])
    for qid, q, _ in test:
        d = np.sqrt(((x - np.array(q)) ** 2).sum(axis=1))
        order = sorted(range(len(d)), key=lambda i: (d[i], train[i][0]))[:5]
        assert got[qid] == pytest.approx(y[order].mean())


def test_knn_asks_every_training_row(spark):
    # Made-up points on a line: the only training row near each query is one of 25,000, each as near as its number says.
    train = spark.range(25_000).select("id", F.array(F.col("id").cast("double")).alias("features"), (F.col("id") % 2).cast("int").alias("target"))
    test = spark.range(0, 25_000, 100).select("id", F.array(F.col("id") + 0.25).alias("features"), F.lit(0).alias("target"))
    got = knn_classify(train, test, ["id"], 1).collect()
    assert len(got) == 250 and all(r.probability == r.id % 2 for r in got)
    odd = knn_classify(train, test.withColumn("features", F.array(F.col("id") + 0.75)), ["id"], 1).collect()
    assert len(odd) == 250 and all(r.probability == 1 - r.id % 2 for r in odd)


def test_least_squares_min_norm_on_singular_system():
    x = np.array([[1.0, 2.0, 2.0], [2.0, 4.0, 4.0], [3.0, 1.0, 1.0], [4.0, 0.0, 0.0]])
    y = np.array([1.0, 2.0, 3.0, 4.0])
    coef = fc.least_squares(x, y)
    assert np.allclose(np.column_stack([np.ones(4), x]) @ coef, y, atol=1e-9)
    assert coef[2] == pytest.approx(coef[3])


def test_arima_recovers_planted_coefficients_of_many_companies(spark):
    rng = np.random.default_rng(1)
    # Made-up ARIMA(1,1,1) series of several companies, each with coefficients of its own, and a short one.
    planted, rows = {"a": (0.5, 0.3), "b": (-0.5, -0.3), "c": (0.6, 0.2), "d": (0.3, 0.4)}, [("short", i, float(i)) for i in range(5)]
    for name, (phi, theta) in planted.items():
        e, w = rng.normal(size=2000), np.zeros(2000)
        for t in range(1, 2000):
            w[t] = 0.2 + phi * w[t - 1] + e[t] + theta * e[t - 1]
        rows += [(name, i, float(y)) for i, y in enumerate(np.cumsum(w))]
    df = spark.createDataFrame(rows, "cik string, day int, NetIncomeLoss double").withColumn("date", F.date_add(F.lit("1990-01-01").cast("date"), F.col("day")))
    out = {r.entity: r for r in fc.entity_arima(df).collect()}
    assert out["short"].status == "short_series" and out["short"].phi is None and len(out) == 5
    for name, (phi, theta) in planted.items():
        r = out[name]
        assert r.phi == pytest.approx(phi, abs=0.1) and r.theta == pytest.approx(theta, abs=0.1) and r.sigma2 == pytest.approx(1, abs=0.1)
        assert len(r.fitted) > 1990 and np.isfinite(r.loglik) and r.fold_mse > 0


def test_forecast_follows_the_recursion(spark):
    fit = spark.createDataFrame([(0.3, 0.5, -0.2, (10.0, 2.0, 0.4))], "const double, phi double, theta double, last struct<y:double,w:double,shock:double>")
    got = fit.select(*[fc.forecast_level(F.lit(h)) for h in (1, 2, 3)]).first()
    level, w = 10.0, 0.3 + 0.5 * 2.0 - 0.2 * 0.4
    for value in got:
        level += w
        assert value == pytest.approx(level)
        w = 0.3 + 0.5 * w


def test_monitored_trees_can_be_cut_where_the_loss_is_lowest(spark, tmp_path):
    rng = np.random.default_rng(4)
    rows = [([float(a), float(b)], int(a + rng.normal(0, 0.5) > 0)) for a, b in rng.normal(size=(400, 2))]
    df = spark.createDataFrame(rows, "features array<double>, target int")
    model = m.fit_pipeline(m.boosted_trees(trees=6, rate=0.3, depth=3), df)
    losses = m.loss_by_trees(model, df)
    for n in (1, 4, 6):
        m.save_model(m.first_trees(model, n), str(tmp_path / str(n)))
        loaded = m.load_model(spark, str(tmp_path / str(n)))
        p = F.when(F.col("target") == 1, F.col("probability")).otherwise(1 - F.col("probability"))
        assert m.scored(loaded, df, ["target"]).agg(F.avg(-F.log(p))).first()[0] == pytest.approx(losses[n - 1], rel=1e-6)


def test_entity_regression_matches_numpy(spark):
    rng = np.random.default_rng(2)
    rows = []
    for cik in (1, 2):
        for q in range(18):
            rev, gp, pl = rng.normal(100, 10), rng.normal(50, 5), rng.normal(20, 3)
            rows.append((cik, q, rev, gp, pl, 1 + 0.1 * rev + 0.2 * gp + 0.9 * pl + rng.normal()))
    df = spark.createDataFrame(rows, "cik long, q int, Revenues double, GrossProfit double, ProfitLoss double, NetIncomeLoss double")
    df = df.withColumn("date", F.date_add(F.to_date(F.lit("2010-01-01")), F.col("q") * 91))
    from ledgerpanel.operators.labels import expanding_folds

    got = {r["cik"]: r for r in fc.entity_regression(df, expanding_folds(df, "cik", "date", 5)).collect()}
    for cik in (1, 2):
        data = sorted([r for r in rows if r[0] == cik], key=lambda r: r[1])
        x = np.array([r[2:5] for r in data])
        y = np.array([r[5] for r in data])
        n, b = len(data), len(data) // 6
        mses = []
        for f in range(1, 6):
            end = n - (6 - f) * b
            coef = fc.least_squares(x[:end], y[:end])
            err = y[end:end + b] - fc.predict(coef, x[end:end + b])
            mses.append(np.mean(err ** 2))
        assert got[cik]["folds"] == 5
        assert got[cik]["mse"] == pytest.approx(np.mean(mses))


def test_logistic_matches_newton_solution(spark):
    from ledgerpanel.operators import models as m

    rng = np.random.default_rng(4)
    # Made-up separable-ish data: 300 rows, 4 features, planted weights.
    x = rng.normal(size=(300, 4))
    y = (x @ np.array([1.5, -2.0, 0.5, 0.0]) + 0.3 + rng.normal(scale=0.5, size=300) > 0).astype(float)
    rows = [(i, x[i].tolist(), int(y[i])) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, features array<double>, target int")
    c = 0.05
    model = m.fit_pipeline(m.logistic(c, 2000, 300), df)
    got = np.array([r["probability"] for r in m.scored(model, df, ["id"]).orderBy("id").collect()])
    # Newton's method on sum(log-loss) + ||w||^2 / (2C), intercept unpenalized.
    xd = np.column_stack([np.ones(300), x])
    w = np.zeros(5)
    pen = np.diag([0.0] + [1.0 / c] * 4)
    for _ in range(50):
        p = 1 / (1 + np.exp(-xd @ w))
        grad = xd.T @ (p - y) + pen @ w
        hess = xd.T @ (xd * (p * (1 - p))[:, None]) + pen
        w -= np.linalg.solve(hess, grad)
    want = 1 / (1 + np.exp(-xd @ w))
    assert np.max(np.abs(got - want)) < 1e-3


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_one_sort_quartiles_match_numpy(spark, seed):
    rng = np.random.default_rng(seed)
    # Made-up columns with many nulls and repeated values.
    n = 301
    a = rng.integers(0, 20, size=n).astype(float)
    b = rng.normal(size=n)
    a[rng.random(n) < 0.3] = np.nan
    b[rng.random(n) < 0.6] = np.nan
    rows = [(None if np.isnan(x) else float(x), None if np.isnan(y) else float(y)) for x, y in zip(a, b)]
    df = spark.createDataFrame(rows, "a double, b double").repartition(5)
    prep = FeaturePreparer(["a", "b"], []).fit(df)
    for name, col in (("a", a), ("b", b)):
        med = np.percentile(col[~np.isnan(col)], 50)
        filled = np.where(np.isnan(col), med, col)
        assert prep.medians[name] == pytest.approx(med)
        assert prep.q1[name] == pytest.approx(np.percentile(filled, 25))
        assert prep.q3[name] == pytest.approx(np.percentile(filled, 75))


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", ["feature_preparer", "training_sequences"])
def test_prepared_features_match_sql(spark, test_data_dir, scale, name):
    from ledgerpanel.plans import models
    from tests.conftest import assert_same_rows

    data_dir = os.path.join(test_data_dir, scale)
    assert_same_rows(getattr(models, name)(spark, data_dir), getattr(models, f"{name.upper()}_SQL"), data_dir, rel=1e-6)


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_knn_matches_brute_force_sql(spark, test_data_dir, scale):
    from ledgerpanel.plans import models
    from tests.conftest import assert_same_rows

    data_dir = os.path.join(test_data_dir, scale)
    assert_same_rows(models.knn_classify(spark, data_dir), models.KNN_CLASSIFY_SQL, data_dir, rel=1e-6)


def test_perceptron_scores_every_test_row(spark, test_data_dir):
    from ledgerpanel.plans import models

    data_dir = os.path.join(test_data_dir, "sf0.01")
    out = models.train_mlp_classifier(spark, data_dir).toPandas()
    expected = models.prepared_labelled(spark, data_dir).where("split = 'test'").count()
    assert len(out) == expected > 0
    assert out["probability"].between(0, 1).all()
    assert ((out["probability"] > 0.5).astype(int) == out["prediction"]).all()
