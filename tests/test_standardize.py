"""Standardization rules on hand-worked rows (made up for the tests), and the identities on the landed facts."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from ledgerpanel.operators import standardize as st
from ledgerpanel.plans import standardize as jobs


def _one(spark, schema, row, rules, passes=1):
    df = spark.createDataFrame([row], schema)
    return st.apply_rules(df, rules, passes).first()


def test_identity_derives_the_missing_term(spark):
    r = _one(spark, "Assets double, AssetsCurrent double, AssetsNoncurrent double", (100.0, 60.0, None),
             [st.Identity("split", "Assets", "AssetsCurrent", "AssetsNoncurrent")])
    assert r["AssetsNoncurrent"] == 40.0 and r["rules"] == ["split"]


def test_tax_sign_repair(spark):
    r = _one(spark, "P double, T double, R double", (100.0, -20.0, 80.0), [st.SignRepair("tax", "P", "T", "R")])
    assert r["T"] == 20.0 and r["rules"] == ["tax"]


def test_defaults_lone_part_and_lone_total(spark):
    rule = [st.Defaults("d", "T", "A", "B")]
    r = _one(spark, "T double, A double, B double", (None, 5.0, None), rule)
    assert (r["T"], r["A"], r["B"]) == (5.0, 5.0, 0.0)
    r = _one(spark, "T double, A double, B double", (7.0, None, None), rule)
    assert (r["T"], r["A"], r["B"]) == (7.0, 7.0, 0.0)


def test_precedence_and_sum_and_swap(spark):
    rules = [st.Precedence("p", "X", ("a", "b")), st.SumFill("s", "Y", ("a", "c")), st.Swap("w", "T", "N")]
    r = _one(spark, "X double, a double, b double, Y double, c double, T double, N double",
             (None, None, 3.0, None, 4.0, 10.0, 50.0), rules)
    assert r["X"] == 3.0 and r["Y"] == 4.0 and (r["T"], r["N"]) == (50.0, 10.0)
    assert r["rules"] == ["p", "s", "w"]


def test_unchanged_rows_log_nothing(spark):
    r = _one(spark, "T double, A double, B double", (10.0, 6.0, 4.0), [st.Identity("i", "T", "A", "B")])
    assert r["rules"] == []


def test_standardized_balance_sheet_identities(spark, test_data_dir):
    data_dir = os.path.join(test_data_dir, "sf0.001")
    bs = jobs.standardize_balance_sheet(spark, data_dir)
    assert bs.count() > 0
    rows = bs.where("Assets IS NOT NULL AND AssetsCurrent IS NOT NULL AND AssetsNoncurrent IS NOT NULL").collect()
    derived = [r for r in rows if "BS_AssetSplit" in r["rules"]]
    assert all(abs(r["Assets"] - r["AssetsCurrent"] - r["AssetsNoncurrent"]) < 1e-3 for r in derived)
    keys = bs.groupBy("adsh", "qtrs").count().where("count > 1").count()
    assert keys == 0


def test_income_and_cash_flow_have_one_row_per_filing_and_length(spark, test_data_dir):
    data_dir = os.path.join(test_data_dir, "odd")
    for df in (jobs.standardize_income_statement(spark, data_dir), jobs.standardize_cash_flow(spark, data_dir)):
        assert df.groupBy("adsh", "qtrs").count().where("count > 1").count() == 0
    audit = jobs.rule_audit(spark, data_dir)
    assert {r["stmt"] for r in audit.collect()} <= {"BS", "IS", "CF"}


def test_stored_members_load_back(spark, test_data_dir):
    data_dir = os.path.join(test_data_dir, "sf0.001")
    result = jobs.standardize_cash_flow(spark, data_dir)
    stored = jobs.load_standardized(spark, data_dir, "CF")
    assert stored["result"].count() == result.count()
    assert set(stored["validation"].columns) == {"check", "category", "rows", "share"}


def test_extended_cash_flow_totals(spark, test_data_dir):
    from pyspark.sql import functions as F

    data_dir = os.path.join(test_data_dir, "sf0.01")
    ext = jobs.extended_cash_flow(spark, data_dir)
    rows = ext.limit(50).collect()
    for r in rows:
        want = sum((r[c] or 0.0) for c in jobs.PAYMENTS_ITEMS)
        assert abs(r["Payments"] - want) < 1e-6
    small = ext.groupBy("cik").count().agg(F.min("count")).first()[0]
    assert small is None or small >= 16


def _standard(spark, stmt, facts, qtrs):
    """Standard measures of one filing made up for the test, from (tag, value) facts."""
    spec = st.SPECS[stmt]
    rows = [("a", 20200331, q, "USD", t, "us-gaap/2020", stmt, 1, i, v) for i, (t, v, q) in enumerate(
        (*f, qtrs) if len(f) == 2 else f for f in facts)]
    frame = spark.createDataFrame(rows, "adsh string, ddate int, qtrs int, uom string, tag string, version string, stmt string, "
                                        "report int, line int, value double")
    sub = spark.createDataFrame([("a", 1, "A", "10-Q", "1231", 2020, "Q1", 20200501, 20200331)],
                                "adsh string, cik long, name string, form string, fye string, fy int, fp string, filed int, period int")
    return st.standardize(frame, sub, spec).collect()


def test_missing_equity_is_assets_less_liabilities(spark):
    r, = _standard(spark, "BS", [("Assets", 100.0), ("Liabilities", 60.0), ("LiabilitiesCurrent", 20.0), ("LongTermDebtNoncurrent", 10.0)], 0)
    assert (r["Equity"], r["LiabilitiesNoncurrent"], r["TemporaryEquity"]) == (40.0, 40.0, 0.0)


def test_lone_noncurrent_assets_are_the_total(spark):
    r, = _standard(spark, "BS", [("AssetsNoncurrent", 70.0)], 0)
    assert (r["Assets"], r["AssetsCurrent"]) == (70.0, 0.0)


def test_costs_and_expenses_are_not_operating_expenses(spark):
    r, = _standard(spark, "IS", [("Revenues", 100.0), ("CostOfRevenue", 60.0), ("CostsAndExpenses", 90.0), ("OperatingIncomeLoss", 10.0)], 1)
    assert (r["GrossProfit"], r["OperatingExpenses"], r["OperatingIncomeLoss"]) == (40.0, 30.0, 10.0)


def test_tax_and_minority_signs_are_tested_on_reported_profit(spark):
    pretax = "IncomeLossFromContinuingOperationsBeforeIncomeTaxesExtraordinaryItemsNoncontrollingInterest"
    r, = _standard(spark, "IS", [(pretax, 100.0), ("IncomeTaxExpenseBenefit", -20.0), ("ProfitLoss", 80.0), ("NetIncomeLoss", 75.0),
                                 ("NetIncomeLossAttributableToNoncontrollingInterest", -5.0)], 1)
    assert (r["IncomeTaxExpense"], r["ContinuingIncomeLoss"], r["DiscontinuedIncomeLoss"], r["NoncontrollingIncome"]) == (20.0, 80.0, 0.0, 5.0)


def test_revenue_without_cost_is_gross_profit(spark):
    r, = _standard(spark, "IS", [("Revenues", 100.0), ("NetIncomeLoss", 7.0)], 1)
    assert (r["GrossProfit"], r["CostOfRevenue"], r["ProfitLoss"], r["NoncontrollingIncome"]) == (100.0, 0.0, 7.0, 0.0)


def test_closing_cash_makes_no_row_of_its_own(spark):
    r, = _standard(spark, "CF", [("NetCashProvidedByUsedInOperatingActivities", 9.0), ("PaymentsToAcquireInvestments", 4.0),
                                 ("CashAndCashEquivalentsAtCarryingValue", 30.0, 0)], 1)
    assert (r["qtrs"], r["PaymentsToAcquireInvestments"], r["CashAndCashEquivalentsEndOfPeriod"]) == (1, -4.0, 30.0)


def test_cash_flow_details_sum_parts_and_sign_values(spark):
    rows = [("a", t, "v", None, 20200331, 1, "USD", v) for t, v in (
        ("Depreciation", -3.0), ("AmortizationOfIntangibleAssets", 2.0), ("PaymentsOfDividendsCommonStock", 5.0), ("Unrelated", 1.0))]
    r, = st.cash_flow_details(spark.createDataFrame(
        rows, "adsh string, tag string, version string, coreg string, ddate int, qtrs int, uom string, value double")).collect()
    assert (r["DepreciationDepletionAndAmortization"], r["PaymentsOfDividends"], r["RepaymentsOfDebt"]) == (5.0, -5.0, None)


@pytest.mark.parametrize("tag", ["InvestmentIncomeInterest", "RegulatedAndUnregulatedOperatingRevenue", "SalesRevenueGoodsGross"])
def test_revenue_under_any_of_its_tags(spark, tag):
    r, = _standard(spark, "IS", [(tag, 100.0), ("CostOfRevenue", 40.0)], 1)
    assert (r["Revenues"], r["GrossProfit"]) == (100.0, 60.0)


def test_overlapping_cost_parts_count_once(spark):
    sold = "CostOfGoodsAndServicesSold"
    r, = _standard(spark, "IS", [("Revenues", 100.0), (f"{sold}DepreciationAndAmortization", 10.0), (f"{sold}Depreciation", 7.0),
                                 (f"{sold}Overhead", -20.0), ("GeneralAndAdministrativeExpense", 3.0), ("SellingAndMarketingExpense", 2.0)], 1)
    assert (r["CostOfRevenue"], r["GrossProfit"], r["OperatingExpenses"], r["OperatingIncomeLoss"]) == (30.0, 70.0, 5.0, 65.0)


def test_cash_flow_with_restricted_cash_and_missing_activities(spark):
    restricted = "CashCashEquivalentsRestrictedCashAndRestrictedCashEquivalents"
    r, = _standard(spark, "CF", [("NetCashProvidedByUsedInOperatingActivities", 9.0), ("CashAndDueFromBanks", 5.0, 0), (restricted, 30.0, 0)], 1)
    assert (r["CashAndCashEquivalentsEndOfPeriod"], r["NetCashFinancing"], r["CashInvestingDisc"], r["CashPeriodChange"]) == (30.0, 0.0, 0.0, 9.0)
    assert r["val_closing_cash"] == 0
    r, = _standard(spark, "CF", [("NetCashProvidedByUsedInOperatingActivities", 9.0)], 1)
    assert r["CashAndCashEquivalentsEndOfPeriod"] is None and r["val_closing_cash"] == 99


def test_continuing_operations_reported_as_the_total(spark):
    x = "ProvidedByUsedInOperatingActivities"
    r, = _standard(spark, "CF", [(f"NetCash{x}", 9.0), (f"NetCash{x}ContinuingOperations", 9.0), (f"Cash{x}DiscontinuedOperations", 2.0)], 1)
    assert (r["NetCashOperating"], r["NetCashOperatingCont"], r["CashOperatingDisc"]) == (11.0, 9.0, 2.0)
    assert "CF_OperatingContinuingMixup" in r["rules"]


def test_audit_counts_the_rows_on_which_a_rule_fired(spark, test_data_dir):
    data_dir = os.path.join(test_data_dir, "sf0.001")
    result = jobs.standardize_balance_sheet(spark, data_dir).select("rules").collect()
    audit = [r for r in jobs.rule_audit(spark, data_dir).collect() if r.stmt == "BS"]
    fired = Counter(rule for r in result for rule in r.rules)
    assert {r.key: r["rows"] for r in audit if r.view == "rule"} == fired and fired
    assert {r.key: r["rows"] for r in audit if r.view == "per_row"} == Counter(str(len(r.rules)) for r in result)
    assert all(r.description for r in audit if r.view == "rule")
