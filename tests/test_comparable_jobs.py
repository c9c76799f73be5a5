"""Comparable statement figures: agreement with SQL, and hand-worked facts made up for the tests."""

from __future__ import annotations

import itertools
import os
import random

import pytest

from ledgerpanel.operators import comparable as ops
from ledgerpanel.plans import comparable
from ledgerpanel.schemas import INCOME_MEASURES
from tests.conftest import assert_same_rows

FACTS = "adsh string, ddate int, qtrs int, tag string, value double, coreg string, uom string"


def _facts(spark, cases: dict[str, dict[str, float]], qtrs: int):
    rows = [(a, 20231231, qtrs, tag, float(v), None, "USD") for a, tags in cases.items() for tag, v in tags.items()]
    return spark.createDataFrame(rows, FACTS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["comparable_revenues", "comparable_operating_results", "validate_flow_statements"])
def test_job_matches_sql(spark, test_data_dir, scale, name):
    data_dir = os.path.join(test_data_dir, scale)
    assert_same_rows(getattr(comparable, name)(spark, data_dir), getattr(comparable, f"{name.upper()}_SQL"), data_dir)


def test_revenue_sources(spark):
    facts = _facts(spark, {
        "parts": {"SalesRevenueGoodsGross": 70, "SalesRevenueServicesNet": 30, "CostOfGoodsSold": -40, "CostOfServices": 10},
        "taxed": {"RevenueFromContractWithCustomerIncludingAssessedTax": 110, "ExciseAndSalesTaxes": 10, "GrossProfit": 25},
        "investor": {"InterestAndDividendIncomeOperating": 5},
        "other": {"Assets": 5},
    }, qtrs=4)
    got = {r["adsh"]: tuple(r[3:]) for r in ops.comparable_revenues(facts).collect()}
    assert got == {"parts": (100.0, 50.0, 50.0), "taxed": (100.0, 75.0, 25.0), "investor": (None, None, 5.0)}


def test_parts_count_only_without_a_reported_total(spark):
    sold = "CostOfGoodsAndServicesSold"
    facts = _facts(spark, {
        "general": {"GeneralAndAdministrativeExpense": 3, "SellingAndMarketingExpense": 2},
        "total": {"SellingGeneralAndAdministrativeExpense": 4, "GeneralAndAdministrativeExpense": 3, "ResearchAndDevelopmentExpense": 1},
        "subtotal": {"Revenues": 100, f"{sold}DepreciationAndAmortization": 10, f"{sold}Depreciation": 7, f"{sold}Amortization": 3,
                     f"{sold}Overhead": -20, "OperatingIncomeLoss": 30},
        "deep": {"CostOfGoodsSoldDepletion": 1, "CostOfGoodsSoldDepreciation": 2, "CostOfServicesCatering": 4},
        "derived": {"Revenues": 50, "GrossProfit": 20, "OperatingExpenses": 5},
        "none": {"Assets": 5},
    }, qtrs=2)
    got = {r["adsh"]: tuple(r[3:]) for r in ops.comparable_operating_results(facts).collect()}
    assert got == {
        "general": (None, None, 5.0, None), "total": (None, None, 5.0, None), "subtotal": (30.0, 70.0, 40.0, 30.0),
        "deep": (7.0, None, None, None), "derived": (30.0, 20.0, 5.0, 15.0),
    }


def _plain_cash_flow(tags: dict[str, float], closing: dict[str, float]) -> tuple:
    """The cash-flow figures of one period, step by step."""
    def first(*names):
        return next((tags[n] for n in names if n in tags), None)

    def added(*terms):
        return sum(t for t in terms if t is not None) if any(t is not None for t in terms) else None

    out = []
    for x in ("Operating", "Financing", "Investing"):
        total = first(f"NetCashProvidedByUsedIn{x}Activities")
        cont = first(f"NetCashProvidedByUsedIn{x}ActivitiesContinuingOperations")
        disc = first(f"CashProvidedByUsedIn{x}ActivitiesDiscontinuedOperations", f"CashProvidedByUsedInDiscontinuedOperations{x}Activities")
        total = total if total is not None else added(cont, disc)
        if total is not None:
            if cont is None and disc is None:
                cont = total
            elif cont is None:
                cont = total - disc
            elif disc is None:
                disc = total - cont
        total, cont, disc = total or 0.0, cont or 0.0, disc or 0.0
        out += [cont + disc if total == cont and disc else total, cont, disc]
    e, r = "EffectOfExchangeRateOnCash", "CashEquivalentsRestrictedCashAndRestrictedCashEquivalents"
    for effect in (first(f"{e}{r}IncludingDisposalGroupAndDiscontinuedOperations"),
                   added(first(e + r, e + "AndCashEquivalents", e), first(f"{e}{r}DisposalGroupIncludingDiscontinuedOperations")),
                   added(first(f"{e}AndCashEquivalentsContinuingOperations", f"{e}ContinuingOperations"),
                         first(f"{e}AndCashEquivalentsDiscontinuedOperations", f"{e}DiscontinuedOperations")), 0.0):
        if effect is not None:
            break
    change = first(f"Cash{r}PeriodIncreaseDecreaseIncludingExchangeRateEffect", "CashAndCashEquivalentsPeriodIncreaseDecrease",
                   "CashPeriodIncreaseDecrease")
    end = next((closing[n] for n in ops.CLOSING_CASH_TAGS if n in closing), None)
    return (*out, effect, change if change is not None else out[0] + out[3] + out[6] + effect, end)


def test_cash_flows_match_a_plain_version_for_random_sets_of_tags(spark):
    rng = random.Random(1)
    flows = [t for kinds in ops.ACTIVITY_TAGS.values() for tags in kinds.values() for t in tags] + ops.RATE_EFFECT_TAGS + ops.CASH_CHANGE_TAGS
    cases, ends = {}, {}
    for i in range(400):
        cases[f"f{i}"] = {t: float(rng.choice([0, 1, 2, 5])) for t in rng.sample(flows, rng.randint(1, 6))}
        ends[f"f{i}"] = {t: float(rng.randint(1, 9)) for t in rng.sample(ops.CLOSING_CASH_TAGS, rng.randint(0, 3))}
    facts = _facts(spark, cases, 2).union(_facts(spark, ends | {"no flows": {"Cash": 1}}, 0)).union(_facts(spark, {"long": cases["f1"]}, 5))
    got = {r["adsh"]: tuple(r[3:]) for r in ops.comparable_cash_flows(facts).collect()}
    assert got == {k: _plain_cash_flow(cases[k], ends[k]) for k in cases}


def test_every_balance_sheet_figure_is_explained(spark):
    facts = _facts(spark, {
        "two": {"Assets": 100, "Liabilities": 60}, "net": {"AssetsNet": 9, "PartnersCapital": 4},
        "debt": {"LiabilitiesCurrent": 5, "LongTermDebtNoncurrent": 7}, "part": {"AssetsNoncurrent": 3},
    }, qtrs=0)
    rows = ops.explain_balance_sheets(facts).collect()
    got = {(r.adsh, r.measure): (r.value, r.rule, r.source) for r in rows}
    assert {k[1]: v for k, v in got.items() if k[0] == "two"} == {
        "Assets": (100.0, 0, "Assets"), "Liabilities": (60.0, 0, "Liabilities"), "Equity": (40.0, 3, None), "AssetsCurrent": (100.0, 6, None),
        "LiabilitiesCurrent": (60.0, 6, None), "AssetsNoncurrent": (0.0, 1, None), "LiabilitiesNoncurrent": (0.0, 2, None)}
    assert got["net", "Assets"] == (9.0, 0, "AssetsNet") and got["net", "Equity"] == (4.0, 0, "PartnersCapital")
    assert got["debt", "LiabilitiesNoncurrent"] == (7.0, 4, "LongTermDebtNoncurrent") and got["debt", "Liabilities"] == (12.0, 2, None)
    assert got["part", "Assets"] == (3.0, 5, None)
    assert len({r.description for r in rows}) == len({r.rule for r in rows}) and all(r.description for r in rows)


def test_explained_figures_are_those_of_the_completed_balance_sheets(spark, test_data_dir):
    data_dir = os.path.join(test_data_dir, "odd")
    wide = {(r.adsh, r.ddate, m): r[m] for r in comparable.complete_balance_sheets(spark, data_dir).collect()
            for m in ops.BALANCE_COLUMNS if r[m] is not None}
    assert {(r.adsh, r.ddate, r.measure): r.value for r in comparable.explain_balance_sheets(spark, data_dir).collect()} == wide


def test_net_income_sources(spark):
    facts = _facts(spark, {
        "flipped": {ops.PRETAX: 100, "IncomeTaxExpenseBenefit": -20, "ProfitLoss": 80},
        "discontinued": {ops.PRETAX: 100, "IncomeTaxExpenseBenefit": 20, ops.DISCONTINUED: 5},
        "net_only": {"NetIncomeLoss": 7},
        "fund": {"NetInvestmentIncome": 3},
    }, qtrs=1)
    got = {r["adsh"]: tuple(r[3:]) for r in ops.comparable_net_income(facts).collect()}
    assert got == {
        "flipped": (100.0, 20.0, 80.0, 80.0, 80.0),
        "discontinued": (100.0, 20.0, 80.0, 85.0, 85.0),
        "net_only": (None, None, 7.0, 7.0, 7.0),
        "fund": (None, None, None, None, 3.0),
    }


def _completed(given: dict[str, float]) -> dict[str, float]:
    """The balance-sheet rules applied one at a time to one filing."""
    s = dict(given)

    def step() -> bool:
        for total, a, b in (("Assets", "AssetsCurrent", "AssetsNoncurrent"),
                            ("Liabilities", "LiabilitiesCurrent", "LiabilitiesNoncurrent"), ("Assets", "Liabilities", "Equity")):
            missing = [n for n in (total, a, b) if n not in s]
            if len(missing) == 1:
                s[missing[0]] = s[a] + s[b] if missing[0] == total else s[total] - s[a if missing[0] == b else b]
                return True
        if "LiabilitiesNoncurrent" not in s and "LongTermDebtNoncurrent" in s:
            s["LiabilitiesNoncurrent"] = s["LongTermDebtNoncurrent"]
            return True
        for side in ("Assets", "Liabilities"):
            parts = [s[side + p] for p in ("Current", "Noncurrent") if side + p in s]
            if side not in s and parts:
                s[side] = parts[0]
                return True
        for side in ("Assets", "Liabilities"):
            if side in s and side + "Current" not in s:
                s[side + "Current"] = s[side]
                return True
        return False

    while step():
        pass
    return s


def test_balance_sheet_completion_for_every_pattern_of_missing_figures(spark):
    values = {"Assets": 100, "AssetsCurrent": 70, "AssetsNoncurrent": 30, "Liabilities": 60, "LiabilitiesCurrent": 45,
              "LiabilitiesNoncurrent": 15, "StockholdersEquity": 40, "LongTermDebtNoncurrent": 9}
    cases = {}
    for n in range(1, len(values) + 1):
        for names in itertools.combinations(values, n):
            cases["+".join(names)] = {k: values[k] for k in names}
    got = {r["adsh"]: r for r in ops.complete_balance_sheets(_facts(spark, cases, qtrs=0)).collect()}
    assert set(got) == set(cases)
    for key, given in cases.items():
        start = {("Equity" if k == "StockholdersEquity" else k): float(v) for k, v in given.items()}
        want = _completed(start)
        for col in ops.BALANCE_COLUMNS:
            if col != "HolderEquity":
                assert got[key][col] == want.get(col), (key, col)
        assert got[key]["HolderEquity"] == given.get("StockholdersEquity")


def test_completed_income_statements(spark):
    schema = "adsh string, qtrs int, " + ", ".join(f"{m} double" for m in INCOME_MEASURES)

    def row(adsh, **given):
        return (adsh, 4, *[given.get(m) for m in INCOME_MEASURES])

    df = spark.createDataFrame([
        row("net", NetIncomeLoss=5.0),
        row("tax", PretaxIncomeLoss=100.0, IncomeTaxExpense=-20.0, ProfitLoss=80.0),
        row("minority", ProfitLoss=80.0, NoncontrollingIncome=-10.0, NetIncomeLoss=70.0),
        row("gross", Revenues=100.0, CostOfRevenue=60.0, OperatingExpenses=30.0),
        row("none"),
    ], schema)
    got = {r["adsh"]: r for r in ops.complete_income_statements(df).collect()}
    net = got["net"]
    assert [net[c] for c in ("ContinuingIncomeLoss", "ProfitLoss", "PretaxIncomeLoss")] == [5.0] * 3
    assert [net[c] for c in ("IncomeTaxExpense", "DiscontinuedIncomeLoss", "NoncontrollingIncome")] == [0.0] * 3
    assert got["tax"]["IncomeTaxExpense"] == 20.0 and got["tax"]["ContinuingIncomeLoss"] == 80.0
    assert got["minority"]["NoncontrollingIncome"] == 10.0
    assert got["gross"]["GrossProfit"] == 40.0 and got["gross"]["OperatingIncomeLoss"] == 10.0
    assert got["none"]["DiscontinuedIncomeLoss"] == 0.0 and got["none"]["Revenues"] is None
