"""Forecasting jobs: per-company least squares, the pooled regression and ARIMA(1,1,1)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpanel.operators import forecast as ops
from ledgerpanel.operators.cleaning import stack
from ledgerpanel.operators.labels import expanding_folds
from ledgerpanel.operators.panel import cross_section_mean
from ledgerpanel.plans.common import output_path
from ledgerpanel.plans.labels import company_series
from ledgerpanel.plans.panel import stored_panel
from ledgerpanel.sources import sinks


def _complete_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return company_series(spark, data_dir).na.drop("any", subset=[ops.TARGET, *ops.REGRESSORS])


def entity_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company, net income regressed on revenues, gross profit and profit over five expanding folds."""
    series = _complete_series(spark, data_dir)
    return ops.entity_regression(series, expanding_folds(series, "cik", "date", 5))


def pooled_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same regression on the per-date panel means, with an 80/20 chronological hold-out."""
    return ops.pooled_regression(cross_section_mean(stored_panel(spark, data_dir)))


def entity_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARIMA(1,1,1) of net income per company and on the cross-sectional mean series."""
    companies = company_series(spark, data_dir).select(F.col("cik").cast("string").alias("entity"), "date", ops.TARGET)
    mean = cross_section_mean(stored_panel(spark, data_dir)).select(F.lit("aggregate").alias("entity"), "date", ops.TARGET)
    # Stored, because each of the fits reads the series again.
    series = sinks.write_and_read(stack([companies, mean]), output_path(spark, data_dir, "arima_series"))
    return ops.entity_arima(series, "entity")
