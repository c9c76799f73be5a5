"""Declared schemas of every input table and the standard measure lists.

Every reader binds one of these schemas instead of inferring types, so a
file with a drifting type fails loudly at read time rather than silently
changing the meaning of a column downstream.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def struct_of(spec: str) -> StructType:
    """Build a StructType from 'name type, name type, ...' text."""
    kinds = {
        "string": StringType(),
        "int": IntegerType(),
        "bigint": LongType(),
        "double": DoubleType(),
        "date": DateType(),
        "boolean": BooleanType(),
        "timestamp_ntz": TimestampNTZType(),
    }
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, kinds[kind], True))
    return StructType(fields)


# Standard balance-sheet measures, in serving order.
BALANCE_MEASURES = [
    "Assets", "AssetsCurrent", "Cash", "AssetsNoncurrent", "Liabilities",
    "LiabilitiesCurrent", "LiabilitiesNoncurrent", "Equity", "HolderEquity",
    "RetainedEarnings", "AdditionalPaidInCapital", "TreasuryStockValue",
    "TemporaryEquity", "RedeemableEquity", "LiabilitiesAndEquity",
]

# Standard income-statement measures, in serving order.
INCOME_MEASURES = [
    "Revenues", "CostOfRevenue", "GrossProfit", "OperatingExpenses",
    "OperatingIncomeLoss", "PretaxIncomeLoss", "IncomeTaxExpense",
    "ContinuingIncomeLoss", "DiscontinuedIncomeLoss", "ProfitLoss",
    "NoncontrollingIncome", "NetIncomeLoss",
]

# Standard cash-flow measures, in serving order.
CASHFLOW_MEASURES = [
    "NetCashOperating", "NetCashOperatingCont", "CashOperatingDisc",
    "NetCashFinancing", "NetCashFinancingCont", "CashFinancingDisc",
    "NetCashInvesting", "NetCashInvestingCont", "CashInvestingDisc",
    "ExchangeRateEffect", "CashPeriodChange",
]

STATEMENT_MEASURES = {
    "BS": BALANCE_MEASURES,
    "IS": INCOME_MEASURES,
    "CF": CASHFLOW_MEASURES,
}

MACRO_COLUMNS = ["GDP", "interest_rate", "unemployment_rate", "median_cpi"]

GROWTH_COLUMNS = [
    "mc_qtr_growth", "mc_qtr_growth_pct",
    "mc_yr_growth", "mc_yr_growth_pct",
    "mc_2yr_growth", "mc_2yr_growth_pct",
]

STATEMENT_META = (
    "adsh string, cik bigint, name string, form string, fye string, fy int, "
    "fp string, date date, filed int, coreg string, report int, ddate int, qtrs int"
)


def _statement_schema(measures: list[str]) -> StructType:
    spec = STATEMENT_META + "".join(f", {m} double" for m in measures)
    return struct_of(spec)


def cap_sheet_schema(quarter_ends: list[str]) -> StructType:
    """The wide cap sheet: cik, ticker, then one double per quarter-end column."""
    spec = "cik bigint, ticker string" + "".join(f", {c} double" for c in quarter_ends)
    return struct_of(spec)


INPUT_SCHEMAS: dict[str, StructType] = {
    "filing_sub": struct_of(
        "adsh string, cik bigint, name string, sic int, countryba string, stprba string, "
        "zipba string, countryinc string, former string, changed int, afs string, fye string, "
        "form string, period int, fy int, fp string, filed int, nciks int"
    ),
    "filing_num": struct_of(
        "adsh string, tag string, version string, coreg string, ddate int, qtrs int, "
        "uom string, value double"
    ),
    "filing_pre": struct_of(
        "adsh string, report int, line int, stmt string, inpth int, rfile string, tag string, "
        "version string, plabel string, negating int"
    ),
    "filing_tag": struct_of(
        "tag string, version string, custom int, abstract int, datatype string, iord string, "
        "crdr string, tlabel string, doc string"
    ),
    "std_balance": _statement_schema(BALANCE_MEASURES),
    "std_income": _statement_schema(INCOME_MEASURES),
    "std_cashflow": _statement_schema(CASHFLOW_MEASURES),
    "price_bars": struct_of("ticker string, bar_time string, close double, volume bigint"),
    "vendor_payloads": struct_of(
        "payload_id bigint, ticker string, endpoint string, fetched_at timestamp_ntz, "
        "status int, body string"
    ),
    "score_requests": struct_of(
        "request_id bigint, received_at timestamp_ntz, ticker string, model_type string, "
        "quarter string, sequence int, horizon string, threshold string, small_cap boolean"
    ),
    "macro_obs": struct_of(
        "series_id string, obs_date string, value string, realtime_start string, realtime_end string"
    ),
}
