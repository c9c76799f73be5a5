"""Ranking, replaying and choosing growth models: hand-worked rows (made up for the tests) and counts on the small tables."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgerpanel.operators.market import complete_years
from ledgerpanel.plans.panel import stored_panel


def test_rows_of_open_quarters_stay_in_incomplete_years(spark):
    rows = [(1, 2023, f"2023-Q{q}") for q in (1, 2, 3, 4)] + [(1, 2024, "2024-Q1"), (2, 2023, "2023-Q1"), (2, 2024, "2024-Q3")]
    df = spark.createDataFrame(rows, "cik long, year int, quarter string")
    got = {tuple(r) for r in complete_years(df, exempt=F.col("quarter").isin("2024-Q1", "2024-Q2")).collect()}
    assert got == set(rows[:5])
