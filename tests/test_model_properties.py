"""Properties of the jobs without SQL statements: rank-error bounds, planted signals, status rules."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerpanel.operators import forecast as fc
from ledgerpanel.operators import models as m
from ledgerpanel.operators.features import FeaturePreparer


def test_approximate_quartiles_within_rank_error(spark):
    n = 20000
    df = spark.range(n).select((F.col("id") * 1.0).alias("x")).repartition(7)
    prep = FeaturePreparer(["x"], [], exact=False, accuracy=10000).fit(df)
    exact = FeaturePreparer(["x"], [], exact=True).fit(df)
    tol = 0.001 * n + 1
    assert abs(prep.medians["x"] - exact.medians["x"]) <= tol
    assert abs(prep.q1["x"] - exact.q1["x"]) <= tol and abs(prep.q3["x"] - exact.q3["x"]) <= tol


def _planted(spark, n=400, seed=9):
    rng = np.random.default_rng(seed)
    # Made-up rows: the label is the sign of the first feature, the rest is noise.
    x = rng.normal(size=(n, 5))
    y = (x[:, 0] > 0).astype(int)
    rows = [(i, x[i].tolist(), int(y[i]), "test" if i % 4 == 0 else "train") for i in range(n)]
    return spark.createDataFrame(rows, "id long, features array<double>, target int, split string")


def _accuracy(pred) -> float:
    r = pred.select(F.avg((F.col("prediction") == F.col("target")).cast("double"))).first()[0]
    return float(r)


def test_boosted_trees_learn_planted_signal(spark):
    df = _planted(spark)
    model = m.fit_pipeline(m.boosted_trees(), df.where("split = 'train'"))
    assert _accuracy(m.scored(model, df.where("split = 'test'"), ["id", "target"])) > 0.85


def test_perceptron_and_kernel_svm_learn_planted_signal(spark):
    df = _planted(spark)
    train, test = df.where("split = 'train'"), df.where("split = 'test'")
    mlp = m.fit_pipeline(m.perceptron(5), train)
    assert _accuracy(m.scored(mlp, test, ["id", "target"])) > 0.85
    svm = m.KernelSVM(balanced=True).fit(train)
    from pyspark.ml.functions import vector_to_array

    out = svm.transform(test.select("id", "target", "features"))
    pred = out.select("target", (vector_to_array("probability")[1] > 0.5).cast("int").alias("prediction"))
    assert _accuracy(pred) > 0.8


def test_unknown_classifier_is_rejected():
    with pytest.raises(ValueError):
        m.make_classifier("boosting")
    with pytest.raises(ValueError):
        m.ModelKey("xgb", True, "month-ahead", "50%")


def test_pooled_regression_matches_numpy(spark):
    rng = np.random.default_rng(6)
    # Made-up per-date means with one leading gap.
    rows = []
    for i in range(30):
        rev, gp, pl = rng.normal(100, 10), rng.normal(50, 5), rng.normal(20, 3)
        rows.append((i, rev if i else None, gp, pl, 2 + 0.1 * rev + 0.3 * gp + 0.8 * pl + rng.normal()))
    df = spark.createDataFrame(rows, "i int, Revenues double, GrossProfit double, ProfitLoss double, NetIncomeLoss double")
    df = df.withColumn("date", F.date_add(F.to_date(F.lit("2015-01-01")), F.col("i") * 30))
    got = fc.pooled_regression(df).first()
    data = [r for r in rows if r[1] is not None]
    x = np.array([r[1:4] for r in data])
    y = np.array([r[4] for r in data])
    cut = int(np.floor(0.8 * len(data)))
    coef = fc.least_squares(x[:cut], y[:cut])
    err = y[cut:] - fc.predict(coef, x[cut:])
    assert (got["train_rows"], got["test_rows"]) == (cut, len(data) - cut)
    assert got["mse"] == pytest.approx(np.mean(err ** 2))


def test_median_label_uses_training_median(spark, test_data_dir):
    from ledgerpanel.plans.models import median_label

    rows = median_label(spark, os.path.join(test_data_dir, "sf0.01")).collect()
    train = np.array([r["value"] for r in rows if r["split"] == "train" and r["value"] is not None])
    med = np.percentile(train, 50)
    assert rows[0]["median"] == pytest.approx(med)
    assert all(r["target"] == int(r["value"] is not None and r["value"] > med) for r in rows)


def test_learners_iterate_over_few_partitions(spark):
    """However many partitions the rows come in, a small training set is learned from one, with all its rows."""
    rows = spark.range(0, 500, 1, 40).select(F.array(F.col("id").cast("double")).alias("features"), (F.col("id") % 2).alias("target"))
    with m.gathered(m.with_vectors(rows), ["fv", "label"]) as data:
        assert (data.rdd.getNumPartitions(), data.count(), data.columns) == (1, 500, ["fv", "label"])
    cores = spark.sparkContext.defaultParallelism
    assert m.partitions_for(spark, cores * m.PARTITION_VALUES[0]) == cores
    assert m.partitions_for(spark, 100 * cores * m.PARTITION_VALUES[1]) == 100 * cores


def test_kernel_machine_learns_from_few_partitions(spark, monkeypatch):
    seen, fit = [], m.LinearSVC.fit
    monkeypatch.setattr(m.LinearSVC, "fit", lambda self, df: seen.append(df.rdd.getNumPartitions()) or fit(self, df))
    m.KernelSVM(components=8).fit(
        spark.range(0, 200, 1, 40).select(F.array(F.col("id") % 2 * 1.0).alias("features"), (F.col("id") % 2).alias("target")))
    assert seen == [1]
