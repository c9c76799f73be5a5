"""Price and vendor jobs agree with their SQL statements on the small and the odd tables."""

from __future__ import annotations

import os

import pytest

from ledgerpanel.plans import prices
from tests.conftest import assert_same_rows

CASES = [
    ("read_price_history", prices.read_price_history, prices.READ_PRICE_HISTORY_SQL),
    ("price_monthly_stats", prices.price_monthly_stats, prices.PRICE_MONTHLY_STATS_SQL),
    ("price_quarterly_rollup", prices.price_quarterly_rollup, prices.PRICE_QUARTERLY_ROLLUP_SQL),
    ("read_company_profiles", prices.read_company_profiles, prices.READ_COMPANY_PROFILES_SQL),
    ("read_cap_history", prices.read_cap_history, prices.READ_CAP_HISTORY_SQL),
    ("monthly_market_cap", prices.monthly_market_cap, prices.MONTHLY_MARKET_CAP_SQL),
    ("monthly_cap_dense", prices.monthly_cap_dense, prices.MONTHLY_CAP_DENSE_SQL),
    ("quarter_end_caps", prices.quarter_end_caps, prices.QUARTER_END_CAPS_SQL),
    ("densify_daily_prices", prices.densify_daily_prices, prices.DENSIFY_DAILY_PRICES_SQL),
    ("coverage_split", prices.coverage_split, prices.COVERAGE_SPLIT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, test_data_dir, scale, name, job, sql):
    data_dir = os.path.join(test_data_dir, scale)
    assert_same_rows(job(spark, data_dir), sql, data_dir, rel=1e-6)


def test_volatility_hand_worked(spark):
    # Made-up closes 100, 110, 99 in one month: sample deviation of two log returns times sqrt(2).
    from pyspark.sql import functions as F

    from ledgerpanel.operators.prices import monthly_price_stats

    rows = spark.createDataFrame(
        [("X", "2020-01-02", 100.0, 1), ("X", "2020-01-03", 110.0, 1), ("X", "2020-01-06", 99.0, 1)],
        "ticker string, d string, close double, volume bigint",
    ).select("ticker", F.to_date("d").alias("day"), F.to_timestamp_ntz("d").alias("ts"), "close", "volume")
    out = monthly_price_stats(rows).first()
    assert abs(out["monthly_volatility"] - 0.200671) < 1e-6


def test_widen_by_ticker_has_one_column_for_every_ticker(spark, test_data_dir):
    data_dir = os.path.join(test_data_dir, "sf0.001")
    df = prices.widen_by_ticker(spark, data_dir)
    listed = {r[0].strip().upper() for r in spark.read.parquet(f"{data_dir}/price_bars.parquet").select("ticker").distinct().collect() if r[0]}
    assert df.columns[0] == "day" and set(df.columns[1:]) == listed


def test_wide_rows_are_spread_over_tasks(spark, monkeypatch):
    from pyspark.sql import functions as F

    from ledgerpanel.operators import prices as ops

    monkeypatch.setattr(ops, "WIDE_VALUES", 6)
    # Made-up bars: 60 days of three tickers, so that two wide rows fill a task.
    bars = spark.range(180).select(F.concat(F.lit("T"), F.col("id") % 3).alias("ticker"), F.date_add(F.lit("2020-01-01").cast("date"), (F.col("id") / 3).cast("int")).alias("day"),
                                   F.col("id").cast("double").alias("close"), F.lit(1).cast("bigint").alias("volume"))
    wide = ops.widen_by_ticker(bars, ["T0", "T1", "T2"]).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.T0, r.T1, r.T2) for r in wide) == [(3.0 * i, 3.0 * i + 1, 3.0 * i + 2) for i in range(60)]
    assert len({r.task for r in wide}) > 10


def test_quarter_end_caps_cover_any_range(spark):
    from ledgerpanel.operators.prices import quarter_end_caps

    rows = spark.createDataFrame([], "ticker string, ts timestamp, day date, close double, volume long")
    shares = spark.createDataFrame([("X", 5.0)], "ticker string, shares_outstanding double")
    ends = sorted(str(r["quarter_end"]) for r in quarter_end_caps(rows, shares, "2000-03-31", "2024-06-30").collect())
    assert len(ends) == 98 and (ends[0], ends[-1]) == ("2000-03-31", "2024-06-30")


def test_volatility_scaled_by_months(spark):
    from pyspark.sql import functions as F

    from ledgerpanel.operators.prices import monthly_price_stats

    # Made-up closes over two months: scaling by the ticker's month count (2).
    rows = spark.createDataFrame(
        [("X", "2020-01-02", 100.0, 1), ("X", "2020-01-03", 110.0, 1), ("X", "2020-01-06", 99.0, 1),
         ("X", "2020-02-03", 101.0, 1)],
        "ticker string, d string, close double, volume bigint",
    ).select("ticker", F.to_date("d").alias("day"), F.to_timestamp_ntz("d").alias("ts"), "close", "volume")
    days = {r["month"]: r["monthly_volatility"] for r in monthly_price_stats(rows).collect()}
    months = {r["month"]: r["monthly_volatility"] for r in monthly_price_stats(rows, scale="months").collect()}
    # January has two returns and the ticker two months, so both scalings agree there.
    assert abs(months["2020-01"] - days["2020-01"]) < 1e-12 and abs(days["2020-01"] - 0.200671) < 1e-6
    assert months["2020-02"] == 0.0 and days["2020-02"] == 0.0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_streamed_daily_caps_match_sql_and_survive_a_second_run(spark, test_data_dir, scale):
    data_dir = os.path.join(test_data_dir, scale)
    for _ in range(2):
        assert_same_rows(prices.stream_cap_history(spark, data_dir), prices.DAILY_CAPS_SQL, data_dir)


def test_daily_caps_do_not_depend_on_the_order_of_payload_files(spark, test_data_dir, tmp_path):
    import pyarrow.parquet as pq

    from ledgerpanel.streaming.caps import daily_caps, start_cap_stream

    data_dir = os.path.join(test_data_dir, "sf0.001")
    payloads = pq.read_table(os.path.join(data_dir, "vendor_payloads.parquet"))
    half = payloads.num_rows // 2
    (tmp_path / "in").mkdir()
    # The later half lands first; part of it is delivered again with the rest.
    for i, part in enumerate([payloads.slice(half), payloads.slice(0, half + 20)]):
        pq.write_table(part, tmp_path / "in" / f"vendor_payloads_{i}.parquet")
        start_cap_stream(spark, str(tmp_path / "in" / "*.parquet"), str(tmp_path / "caps")).awaitTermination()
    assert_same_rows(daily_caps(spark, str(tmp_path / "caps")), prices.DAILY_CAPS_SQL, data_dir)
