"""Label, split and metric jobs: SQL agreement and the invariants of the open ones."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from ledgerpanel.plans import labels
from tests.conftest import assert_same_rows

NAMES = [
    "forward_growth_label", "threshold_label", "label_grid_export", "binary_metrics", "confusion_matrix",
    "classification_report", "regression_metrics", "class_weights", "chronological_split", "expanding_folds",
    "group_split", "stratified_folds",
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, test_data_dir, scale, name):
    data_dir = os.path.join(test_data_dir, scale)
    assert_same_rows(getattr(labels, name)(spark, data_dir), getattr(labels, f"{name.upper()}_SQL"), data_dir, rel=1e-6)


def test_group_split_is_exact_and_disjoint(spark, test_data_dir):
    data_dir = os.path.join(test_data_dir, "sf0.01")
    rows = labels.group_split(spark, data_dir).collect()
    tickers = [r["ticker"] for r in rows]
    assert len(tickers) == len(set(tickers))
    assert sum(r["split"] == "test" for r in rows) == math.ceil(0.2 * len(rows))
    again = {r["ticker"]: r["split"] for r in labels.group_split(spark, data_dir).collect()}
    assert again == {r["ticker"]: r["split"] for r in rows}


def test_stratified_folds_are_balanced(spark, test_data_dir):
    data_dir = os.path.join(test_data_dir, "sf0.01")
    folds = labels.stratified_folds(spark, data_dir)
    labelled = labels.forward_growth_label(spark, data_dir)
    assert folds.count() == labelled.count()
    sizes = folds.groupBy("target", "fold").count().collect()
    for cls in {r["target"] for r in sizes}:
        counts = [r["count"] for r in sizes if r["target"] == cls]
        assert max(counts) - min(counts) <= 1


def test_decumulation_and_label_hand_cases(spark):
    from ledgerpanel.operators.labels import forward_growth

    # Made-up caps: A 100 -> 150 -> 240, B 10 -> 30, one-row horizon.
    rows = [("A", 1, "2020-03-31", 100.0, None), ("A", 1, "2020-06-30", 150.0, 0.5), ("A", 1, "2020-09-30", 240.0, 0.6),
            ("B", 2, "2020-03-31", 10.0, None), ("B", 2, "2020-06-30", 30.0, 2.0)]
    df = spark.createDataFrame(rows, "ticker string, cik long, d string, market_cap double, mc_qtr_growth_pct double")
    df = df.withColumn("date", F.to_date("d")).withColumn("filed", F.lit(1)).withColumn("small_cap", F.lit(1))
    out = {(r["ticker"], str(r["date"])): r["target"] for r in forward_growth(df, 1, 0.5).collect()}
    assert out == {("A", "2020-03-31"): 0, ("A", "2020-06-30"): 1, ("B", "2020-03-31"): 1}
