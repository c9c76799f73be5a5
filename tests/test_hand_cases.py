"""Hand-worked cases for the building blocks (made-up rows, small enough to check by eye)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerpanel.functions import scalars
from ledgerpanel.operators import labels, market
from ledgerpanel.operators.financials import decumulate
from ledgerpanel.operators.filings import total_or_parts


def test_industry_group_and_dates(spark):
    df = spark.createDataFrame([(2834, "20230331.0"), (100, "20230231"), (None, None)], "sic int, d string")
    out = df.select(scalars.industry_group("sic").alias("g"), scalars.parse_yyyymmdd("d").alias("d")).collect()
    assert [r["g"] for r in out] == ["28", "01", None]
    assert [str(r["d"]) if r["d"] else None for r in out] == ["2023-03-31", None, None]


def test_quarter_labels_and_offsets(spark):
    df = spark.createDataFrame([("2020-05-17", "2020-01-02 00:00:00-05:00")], "d string, t string")
    r = df.select(
        scalars.quarter_label(F.to_date("d")).alias("q"), scalars.quarter_end(F.to_date("d")).alias("qe"),
        scalars.parse_offset_timestamp("t").alias("ts"),
    ).first()
    assert r["q"] == "2020-Q2" and str(r["qe"]) == "2020-06-30" and str(r["ts"]) == "2020-01-02 05:00:00"


def test_decumulation(spark):
    rows = [(1, 2020, "2020-03-31", 10.0), (1, 2020, "2020-06-30", 25.0), (1, 2020, "2020-09-30", 45.0),
            (1, 2020, "2020-12-31", 70.0), (1, 2021, "2021-03-31", 12.0),
            (2, 2020, "2020-03-31", 10.0), (2, 2020, "2020-06-30", None), (2, 2020, "2020-09-30", 45.0), (2, 2020, "2020-12-31", 70.0)]
    df = spark.createDataFrame(rows, "cik long, fy int, d string, v double").select(
        "cik", "fy", F.to_date("d").alias("date"), F.lit(1).alias("filed"), F.lit("a").alias("adsh"), "v")
    out = {(r["cik"], str(r["date"])): r["v"] for r in decumulate(df, ["v"]).collect()}
    assert [out[(1, d)] for d in ("2020-03-31", "2020-06-30", "2020-09-30", "2020-12-31", "2021-03-31")] == [10, 15, 20, 25, 12]
    assert [out[(2, d)] for d in ("2020-03-31", "2020-06-30", "2020-09-30", "2020-12-31")] == [10, None, 45, 25]


def test_growth_and_size_flags(spark):
    caps = spark.createDataFrame(
        [(1, "T", f"2020-{m:02d}-28", v) for m, v in ((3, 100.0), (6, 150.0), (9, 0.0), (12, 50.0))],
        "cik long, ticker string, d string, market_cap double",
    ).select("cik", "ticker", F.to_date("d").alias("date"), "market_cap")
    g = [r["mc_qtr_growth_pct"] for r in market.trailing_growth(caps).orderBy("date").collect()]
    assert g == [None, 0.5, -1.0, None]
    flags = spark.createDataFrame([(v,) for v in (299.99, 300.0, 2000.0, 2000.01)], "market_cap double")
    out = [(r["small_cap"], r["micro_cap"]) for r in market.size_flags(flags).collect()]
    assert out == [(1, 1), (1, 0), (1, 0), (0, 0)]


def test_complete_years_and_history(spark):
    rows = [(1, y, q) for y, n in ((2020, 4), (2021, 4), (2022, 3)) for q in range(n)]
    rows += [(2, y, q) for y in (2020, 2021, 2022) for q in range(4)]
    df = spark.createDataFrame(rows, "cik long, year int, q int")
    kept = market.min_history(market.complete_years(df), "cik", 12)
    counts = {r["cik"]: r["count"] for r in kept.groupBy("cik").count().collect()}
    assert counts == {2: 12}


def test_sequence_counts(spark):
    from ledgerpanel.plans.models import sequences

    rows = [(1, "T", f"2020-01-{d:02d}", 1, [float(d)], 0.6, 1) for d in range(1, 13)]
    df = spark.createDataFrame(rows, "cik long, ticker string, d string, filed int, features array<double>, mc_qtr_growth_pct double, small_cap int")
    df = df.withColumn("date", F.to_date("d")).withColumn("mc_yr_growth_pct", F.col("mc_qtr_growth_pct")).withColumn("mc_2yr_growth_pct", F.col("mc_qtr_growth_pct"))
    assert [sequences(df, 4, h).count() for h in (1, 4, 8)] == [8, 5, 1]


def test_expanding_folds_sizes(spark):
    df = spark.createDataFrame([(1, f"2020-01-{d:02d}") for d in range(1, 13)], "cik long, d string").select("cik", F.to_date("d").alias("date"))
    folds = labels.expanding_folds(df).groupBy("fold", "role").count().collect()
    train = {r["fold"]: r["count"] for r in folds if r["role"] == "train"}
    test = {r["fold"]: r["count"] for r in folds if r["role"] == "test"}
    assert train == {1: 2, 2: 4, 3: 6, 4: 8, 5: 10} and set(test.values()) == {2}


def test_class_weights(spark):
    df = spark.createDataFrame([(0,)] * 80 + [(1,)] * 20, "target int")
    w = {r["target"]: r["weight"] for r in labels.class_weights(df).collect()}
    assert w[0] == pytest.approx(0.25) and w[1] == pytest.approx(1.5)


def test_total_or_parts(spark):
    df = spark.createDataFrame([(9.0, 1.0, 2.0), (None, 1.0, None), (None, None, None)], "t double, a double, b double")
    assert [r[0] for r in df.select(total_or_parts("t", "a", "b")).collect()] == [9.0, 1.0, 0.0]


def test_replication_follows_class_weights(spark):
    df = spark.createDataFrame([(0,)] * 80 + [(1,)] * 20, "target int")
    # Weights 0.25 and 1.5: each positive row appears six times.
    counts = {r["target"]: r["count"] for r in labels.replicate_by_weight(df).groupBy("target").count().collect()}
    assert counts == {0: 80, 1: 120}
    w = {r["target"]: r["weight"] for r in labels.with_class_weights(df).select("target", "weight").distinct().collect()}
    assert w[1] == pytest.approx(1.5)
