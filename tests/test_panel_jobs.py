"""The panel jobs agree with their SQL statements on the small and the odd tables."""

from __future__ import annotations

import os

import pytest

from ledgerpanel.plans import panel
from tests.conftest import assert_same_rows

CASES = [
    ("small_cap_winners", panel.small_cap_winners, panel.SMALL_CAP_WINNERS_SQL),
    ("build_market_caps", panel.build_market_caps, panel.MARKET_CAPS_SQL),
    ("build_financials", panel.build_financials, panel.FINANCIALS_SQL),
    ("build_macro", panel.build_macro, panel.MACRO_SQL),
    ("build_panel", panel.build_panel, panel.PANEL_SQL),
    ("build_price_panel", panel.build_price_panel, panel.PRICE_PANEL_SQL),
    ("monthly_macro_alignment_report", panel.monthly_macro_alignment_report, panel.MACRO_ALIGNMENT_REPORT_SQL),
    ("align_macro_calendar", panel.align_macro_calendar, panel.ALIGN_MACRO_CALENDAR_SQL),
    ("macro_quarterly", panel.macro_quarterly, panel.MACRO_QUARTERLY_SQL),
    ("cross_section_mean", panel.cross_section_mean, panel.CROSS_SECTION_MEAN_SQL),
    ("latest_company_snapshot", panel.latest_company_snapshot, panel.LATEST_COMPANY_SNAPSHOT_SQL),
    ("entity_history", panel.entity_history, panel.ENTITY_HISTORY_SQL),
    ("select_ytd_income", panel.select_ytd_income, panel.SELECT_YTD_INCOME_SQL),
    ("decumulate_income", panel.decumulate_income, panel.DECUMULATE_INCOME_SQL),
    ("as_first_reported", panel.as_first_reported, panel.AS_FIRST_REPORTED_SQL),
    ("canonical_company_names", panel.canonical_company_names, panel.CANONICAL_COMPANY_NAMES_SQL),
    ("select_active_entities", panel.select_active_entities, panel.SELECT_ACTIVE_ENTITIES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, test_data_dir, scale, name, job, sql):
    data_dir = os.path.join(test_data_dir, scale)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_alignment_report_counts_leading_gaps_apart(spark):
    from ledgerpanel.operators.macro import alignment_report

    rows = [("2020-01-31", None, None), ("2020-02-29", 2.0, None), ("2020-03-31", None, None), ("2020-04-30", None, None),
            ("2020-05-31", 3.0, None)]
    df = spark.createDataFrame(rows, "date string, a double, b double").selectExpr("date(date) AS date", "a", "b")
    got = {tuple(r) for r in alignment_report(df, ["a", "b"]).collect()}
    assert got == {("a", 5, 3, 2, 1), ("b", 5, 5, 0, 5)}


def test_price_features_narrow_the_panel_to_quarters_that_have_them(spark, test_data_dir):
    from pyspark.sql import functions as F

    from ledgerpanel.operators.panel import PANEL_COLUMNS, build_panel

    data_dir = os.path.join(test_data_dir, "sf0.001")
    parts = [panel.financials_frame(spark, data_dir), panel.macro_frame(spark, data_dir), panel.market_caps_frame(spark, data_dir)]
    plain = build_panel(*parts)
    # Made-up price features for every ticker and quarter: the panel then keeps its rows and gains the columns.
    prices = parts[2].select("ticker", "quarter").distinct().withColumns(
        {"avg_close": F.lit(10.0), "volume_total": F.lit(500.0), "volatility": F.lit(0.2)})
    priced = build_panel(*parts, prices)
    assert priced.columns == PANEL_COLUMNS + ["avg_close", "volume_total", "volatility"]
    assert priced.count() == plain.count() > 0
    assert priced.where("avg_close = 10 AND volume_total = 500 AND volatility = 0.2").count() == plain.count()
    assert build_panel(*parts, prices.limit(0)).count() == 0
