"""Jobs that make statement figures comparable across companies, and check how well they add up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpanel.operators import comparable as ops
from ledgerpanel.operators.profiling import validate_identities
from ledgerpanel.plans.common import output_path, tables
from ledgerpanel.sources import sinks

INCOME_CHECKS = {
    "revenue": ("Revenues", ["CostOfRevenue", "GrossProfit"]),
    "gross": ("GrossProfit", ["OperatingExpenses", "OperatingIncomeLoss"]),
    "tax": ("PretaxIncomeLoss", ["IncomeTaxExpense", "ContinuingIncomeLoss"]),
    "profit": ("ProfitLoss", ["ContinuingIncomeLoss", "DiscontinuedIncomeLoss"]),
    "owners": ("ProfitLoss", ["NetIncomeLoss", "NoncontrollingIncome"]),
}
CASH_FLOW_CHECKS = {
    "operating": ("NetCashOperating", ["NetCashOperatingCont", "CashOperatingDisc"]),
    "financing": ("NetCashFinancing", ["NetCashFinancingCont", "CashFinancingDisc"]),
    "investing": ("NetCashInvesting", ["NetCashInvestingCont", "CashInvestingDisc"]),
    "change": ("CashPeriodChange", ["NetCashOperating", "NetCashFinancing", "NetCashInvesting", "ExchangeRateEffect"]),
}


def comparable_revenues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenues, cost and gross profit per filing and period, whichever tags report them."""
    return ops.comparable_revenues(tables(spark, data_dir).filing_num)


def comparable_net_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-tax, tax, continuing and net income per filing and period, whichever tags report them."""
    return ops.comparable_net_income(tables(spark, data_dir).filing_num)


def comparable_operating_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost, gross profit, operating expenses and operating income per filing and period, from totals or overlapping parts."""
    return ops.comparable_operating_results(tables(spark, data_dir).filing_num)


def comparable_cash_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net cash by activity, exchange effect, change in cash and closing cash per filing and period."""
    return ops.comparable_cash_flows(tables(spark, data_dir).filing_num)


def explain_balance_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule and tag behind every figure of the completed balance sheets, written with a count of each rule's uses."""
    path = output_path(spark, data_dir, "explained_balance")
    rows = sinks.write_and_read(ops.explain_balance_sheets(tables(spark, data_dir).filing_num), path)
    sinks.write_table(rows.groupBy("rule", "description").agg(F.count("*").alias("figures")), path + "_rules")
    return rows


def complete_balance_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance-sheet totals and parts per filing and date, with derivable figures filled."""
    return ops.complete_balance_sheets(tables(spark, data_dir).filing_num)


def complete_income_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized income statements with repaired signs and derivable figures filled, written and read back."""
    completed = ops.complete_income_statements(tables(spark, data_dir).std_income)
    return sinks.write_and_read(completed, output_path(spark, data_dir, "completed_income"))


def validate_flow_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error category per identity of the income and cash-flow statements, with counts and shares."""
    t = tables(spark, data_dir)
    income = validate_identities(t.std_income.distinct(), INCOME_CHECKS, exact=1e-9)
    return income.unionByName(validate_identities(t.std_cashflow.distinct(), CASH_FLOW_CHECKS, exact=1e-9))


# ---- the same results stated in SQL --------------------------------------------------------------

def _tag(name: str) -> str:
    return f"min(value) FILTER (tag = '{name}')"


def _sum(*terms: str) -> str:
    return f"(CASE WHEN coalesce({', '.join(terms)}) IS NOT NULL THEN {' + '.join(f'coalesce({t}, 0)' for t in terms)} END)"


_FLOWS = "FROM filing_num WHERE coreg IS NULL AND uom = 'USD' AND qtrs > 0 AND value IS NOT NULL GROUP BY adsh, ddate, qtrs"

COMPARABLE_REVENUES_SQL = f"""
WITH s AS (
    SELECT adsh, ddate, qtrs,
        coalesce({_tag('Revenues')}, {_tag('SalesRevenueNet')},
            {_sum(f"coalesce({_tag('SalesRevenueGoodsNet')}, {_tag('SalesRevenueGoodsGross')})",
                  f"coalesce({_tag('SalesRevenueServicesNet')}, {_tag('SalesRevenueServicesGross')})",
                  _tag('OtherSalesRevenueNet'))},
            {_tag('RevenueFromContractWithCustomerExcludingAssessedTax')},
            {_tag('RevenueFromContractWithCustomerIncludingAssessedTax')} - coalesce({_tag('ExciseAndSalesTaxes')}, 0),
            {_tag('RevenuesExcludingInterestAndDividends')},
            {_sum(_tag('RegulatedAndUnregulatedOperatingRevenue'), _tag('HealthCareOrganizationPatientServiceRevenue'),
                  _tag('ContractsRevenue'), _tag('RevenueOilAndGasServices'))},
            {_tag('InvestmentIncomeInterest')}) AS r,
        coalesce(abs({_tag('CostOfRevenue')}), abs({_tag('CostOfGoodsAndServicesSold')}),
            {_sum(f"abs({_tag('CostOfGoodsSold')})", f"abs({_tag('CostOfServices')})")}) AS k,
        {_tag('GrossProfit')} AS g,
        coalesce({_tag('GrossInvestmentIncomeOperating')}, {_tag('InterestAndDividendIncomeOperating')}) AS investing
    {_FLOWS}
), filled AS (
    SELECT adsh, ddate, qtrs, coalesce(r, k + g) AS Revenues, coalesce(k, r - g) AS CostOfRevenue,
           coalesce(g, r - k, investing) AS GrossProfit
    FROM s
)
SELECT * FROM filled WHERE coalesce(Revenues, CostOfRevenue, GrossProfit) IS NOT NULL
"""

def _tree(tag: str) -> str:
    parts = ops.TAG_PARTS.get(tag)
    own = f"abs({_tag(tag)})" if tag.startswith("CostOf") else _tag(tag)
    return f"coalesce({own}, {_sum(*map(_tree, parts))})" if parts else own


COMPARABLE_OPERATING_RESULTS_SQL = f"""
WITH plain AS ({COMPARABLE_REVENUES_SQL}), s AS (
    SELECT adsh, ddate, qtrs, {_tag('OperatingExpenses')} AS e, {_tag('OperatingIncomeLoss')} AS o,
        coalesce(abs({_tag('CostOfRevenue')}), {_tree('CostOfGoodsAndServicesSold')},
                 {_sum(_tree('CostOfGoodsSold'), _tree('CostOfServices'))}) AS k,
        {_sum(_tree('SellingGeneralAndAdministrativeExpense'), _tag('ResearchAndDevelopmentExpense'))} AS parts
    {_FLOWS}
), a AS (
    SELECT adsh, ddate, qtrs, e, o, parts, coalesce(k, CostOfRevenue) AS k, coalesce(GrossProfit, Revenues - coalesce(k, CostOfRevenue)) AS g
    FROM s LEFT JOIN plain USING (adsh, ddate, qtrs)
), b AS (SELECT *, coalesce(e, g - o, parts) AS x FROM a)
SELECT adsh, ddate, qtrs, k AS CostOfRevenue, g AS GrossProfit, x AS OperatingExpenses, coalesce(o, g - x) AS OperatingIncomeLoss
FROM b WHERE coalesce(k, g, x, o) IS NOT NULL
"""

VALIDATE_FLOW_STATEMENTS_SQL = "WITH i AS (SELECT DISTINCT * FROM std_income), c AS (SELECT DISTINCT * FROM std_cashflow), e AS (" + \
    " UNION ALL ".join(
        f"SELECT '{name}' AS \"check\", {left} AS l, {' + '.join(right)} AS r FROM {table}"
        for table, checks in (("i", INCOME_CHECKS), ("c", CASH_FLOW_CHECKS)) for name, (left, right) in checks.items()
    ) + """), k AS (
    SELECT "check", CASE WHEN l IS NULL OR r IS NULL OR l = 0 THEN NULL WHEN abs(l - r) / abs(l) < 1e-9 THEN 0
        WHEN abs(l - r) / abs(l) < 0.01 THEN 1 WHEN abs(l - r) / abs(l) < 0.05 THEN 5
        WHEN abs(l - r) / abs(l) < 0.10 THEN 10 ELSE 99 END AS category
    FROM e
)
SELECT "check", category, count(*) AS rows, count(*) / sum(count(*)) OVER (PARTITION BY "check") AS share
FROM k GROUP BY "check", category
"""
