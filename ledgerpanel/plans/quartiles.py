"""Quartiles of every financial measure as they were known in each quarter, from stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpanel.operators.stats import known_quantiles, summarise_values
from ledgerpanel.plans.common import input_version, output_path
from ledgerpanel.plans.panel import financials_frame
from ledgerpanel.schemas import BALANCE_MEASURES, CASHFLOW_MEASURES, INCOME_MEASURES
from ledgerpanel.sources.versioned import VersionedStore

MEASURES = BALANCE_MEASURES + INCOME_MEASURES + CASHFLOW_MEASURES
SCHEMA = "measure string, n bigint, sketch binary, quarter string"


def add_quarters(financials: DataFrame, path: str, quarters: list[str] | None = None) -> VersionedStore:
    """Summarise the rows of some quarters, all if None, and store or replace these quarters' summaries; no others are read."""
    store = VersionedStore(financials.sparkSession, path, {"summaries": SCHEMA}, {"summaries": ["quarter"]})
    rows = financials if quarters is None else financials.where(F.col("quarter").isin(quarters))
    store.replace("summaries", summarise_values(rows, "quarter", MEASURES), None if quarters is None else [f"quarter={q}" for q in quarters])
    return store


def quartiles_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quarter and measure: how many values were known by then, and their quartiles."""
    version = input_version(spark, data_dir, ["std_balance", "std_income", "std_cashflow", "filing_sub"])
    store = add_quarters(financials_frame(spark, data_dir), output_path(spark, data_dir, f"summaries/{version}"))
    out = known_quantiles(store.read("summaries"), "quarter", [0.25, 0.5, 0.75])
    return out.select("quarter", "measure", "n", *[F.get("q", F.lit(i)).alias(c) for i, c in enumerate(("q1", "median", "q3"))])
