"""Jobs over the raw filing tables that tell where tags are used, what companies restated, and the panel built from raw facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerpanel.functions.scalars import fiscal_quarter, parse_yyyymmdd, quarter_label
from ledgerpanel.operators import comparable
from ledgerpanel.operators import filings as ops
from ledgerpanel.operators.cleaning import conform, shape_columns, stack
from ledgerpanel.operators.financials import filter_years
from ledgerpanel.operators.market import complete_years, min_history
from ledgerpanel.operators.panel import attach_macro
from ledgerpanel.plans.common import output_path, tables
from ledgerpanel.plans.panel import macro_frame, market_caps_frame
from ledgerpanel.schemas import INPUT_SCHEMAS, struct_of
from ledgerpanel.sources import sinks

FILER_COLUMNS = [c for c in INPUT_SCHEMAS["filing_sub"].names if c not in ("adsh", "filed")]


def official_tag_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every official monetary tag with the statement lines that show it and their filing company; unused tags keep one row.

    The dictionary is the small side of the join with the lines, so a tag
    that most filings use does not gather in one task; unused tags are found
    against the distinct tags of the lines.
    """
    t = tables(spark, data_dir)
    official = (F.col("datatype") == "monetary") & (F.col("custom") == 0) & F.col("version").contains("us-gaap") & F.col("tlabel").isNotNull()
    tags = t.filing_tag.where(official).select("tag", "version", "tlabel").distinct()
    lines = ops.clean_presentation(t.filing_pre)
    used = lines.join(tags, ["tag", "version"]).join(t.filing_sub.select("adsh", *FILER_COLUMNS), "adsh", "left")
    unused = tags.join(lines.select("tag", "version").distinct(), ["tag", "version"], "left_anti")
    return shape_columns(stack([used, unused]), keep=["tag", "version", "tlabel", "adsh", "report", "line", "stmt", *FILER_COLUMNS])


OFFICIAL_TAG_USAGE_SQL = f"""
WITH t AS (
    SELECT DISTINCT tag, version, tlabel FROM filing_tag
    WHERE datatype = 'monetary' AND custom = 0 AND contains(version, 'us-gaap') AND tlabel IS NOT NULL
), l AS (SELECT DISTINCT adsh, report, line, stmt, tag, version FROM filing_pre WHERE inpth = 0 AND negating = 0)
SELECT t.tag, t.version, t.tlabel, l.adsh, l.report, l.line, l.stmt, {', '.join('s.' + c for c in FILER_COLUMNS)}
FROM t LEFT JOIN l ON t.tag = l.tag AND t.version = l.version LEFT JOIN filing_sub s ON l.adsh = s.adsh
"""


def find_restated_figures(spark: SparkSession, data_dir: str, least_change: float = 0.01) -> DataFrame:
    """Figures whose value in the company's last filing differs from that in its first by more than ``least_change``.

    One aggregation keeps only the first and the last report of each figure,
    with partial results before the shuffle.
    """
    t = tables(spark, data_dir)
    facts = ops.usable_numbers(t.filing_num).where(F.col("tag").isNotNull()).join(t.filing_sub.select("adsh", "cik", "filed"), "adsh")
    ends = facts.groupBy("cik", "tag", "ddate", "qtrs").agg(
        F.min(F.struct("filed", "adsh", "value")).alias("first"),
        F.max(F.struct("filed", "adsh", (-F.col("value")).alias("value"))).alias("last"))  # of several values the smallest counts
    first, last = F.col("first.value"), -F.col("last.value")
    return ends.where(F.abs(last - first) > least_change * F.abs(first)).select(
        "cik", "tag", "ddate", "qtrs", F.col("first.filed").alias("first_filed"), first.alias("first_value"),
        F.col("last.filed").alias("last_filed"), last.alias("last_value"),
        F.when(first != 0, (last - first) / F.abs(first)).alias("change"))


RESTATED_FIGURES_SQL = """
WITH f AS (
    SELECT s.cik, n.tag, n.ddate, n.qtrs, s.filed, n.adsh, min(n.value) AS value
    FROM filing_num n JOIN filing_sub s USING (adsh)
    WHERE n.coreg IS NULL AND n.uom = 'USD' AND n.value IS NOT NULL GROUP BY ALL
), e AS (
    SELECT *, row_number() OVER (PARTITION BY cik, tag, ddate, qtrs ORDER BY filed, adsh) AS a,
           row_number() OVER (PARTITION BY cik, tag, ddate, qtrs ORDER BY filed DESC, adsh DESC) AS z FROM f
)
SELECT x.cik, x.tag, x.ddate, x.qtrs, x.filed AS first_filed, x.value AS first_value, y.filed AS last_filed, y.value AS last_value,
       CASE WHEN x.value <> 0 THEN (y.value - x.value) / abs(x.value) END AS change
FROM e x JOIN e y ON x.cik = y.cik AND x.tag = y.tag AND x.ddate = y.ddate AND x.qtrs = y.qtrs AND x.a = 1 AND y.z = 1
WHERE abs(y.value - x.value) > 0.01 * abs(x.value)
"""

BALANCE = ["Assets", "AssetsCurrent", "AssetsNoncurrent", "Liabilities", "LiabilitiesCurrent", "LiabilitiesNoncurrent", "HolderEquity", "Equity"]
INCOME = ["Revenues", "CostOfRevenue", "GrossProfit", "OperatingExpenses", "OperatingIncomeLoss", "PretaxIncomeLoss", "IncomeTaxExpense",
          "ContinuingIncomeLoss", "ProfitLoss", "NetIncomeLoss"]
CASH = [f"{kind}{x}{end}" for x in comparable.ACTIVITIES for kind, end in (("NetCash", ""), ("NetCash", "Cont"), ("Cash", "Disc"))] + [
    "ExchangeRateEffect", "CashPeriodChange", "ClosingCash"]
RAW_PANEL_SCHEMA = struct_of(
    "adsh string, cik bigint, ticker string, date date, filed int, quarter string, " + ", ".join(f"{c} double" for c in BALANCE + INCOME + CASH)
    + ", GDP double, interest_rate double, unemployment_rate double, median_cpi double, market_cap double, mc_yr_growth_pct double, small_cap int")


def raw_filings_to_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company-by-quarter panel straight from raw facts, written as a table.

    Only facts about a report's own period matter, a small part of all; they
    are stored once and then read for each statement.
    """
    t = tables(spark, data_dir)
    filings = t.filing_sub.where(F.col("form").isin(ops.MAIN_FORMS)).select(
        "adsh", "cik", "fy", "filed", "period", fiscal_quarter("fp").alias("n"), parse_yyyymmdd("period").alias("date"))
    filings = filter_years(filings.where("n IS NOT NULL"))
    own = t.filing_num.join(filings.select("adsh", F.col("period").alias("ddate"), "n"), ["adsh", "ddate"]).where(
        F.col("qtrs").isin(0) | (F.col("qtrs") == F.col("n"))).drop("n")
    base = output_path(spark, data_dir, "raw_panel_parts")
    facts = sinks.write_and_read(own.select(*t.filing_num.columns), f"{base}/facts")
    statements = {
        "balance": comparable.complete_balance_sheets(facts).drop("ddate"),
        "revenues": comparable.comparable_revenues(facts).select("adsh", "Revenues"),
        "results": comparable.comparable_operating_results(facts).drop("ddate", "qtrs"),
        "net_income": comparable.comparable_net_income(facts).drop("ddate", "qtrs"),
        "cash": comparable.comparable_cash_flows(facts).drop("ddate", "qtrs"),
    }
    joined = filings
    for name, rows in statements.items():  # stored, so that each is planned on its own
        joined = joined.join(sinks.write_and_read(rows, f"{base}/{name}"), "adsh", "inner" if name in ("balance", "cash") else "left")
    joined = joined.where(F.coalesce(*INCOME).isNotNull())
    before = Window.partitionBy("cik", "fy").orderBy("period", "filed", "adsh")
    joined = joined.withColumns({c: F.coalesce(F.col(c) - F.lag(c).over(before), F.col(c)) for c in INCOME})
    caps = market_caps_frame(spark, data_dir).select("cik", "quarter", "ticker", "market_cap", "mc_yr_growth_pct", "small_cap")
    panel = attach_macro(joined.withColumns({"quarter": quarter_label("date"), "year": F.year("date")}), macro_frame(spark, data_dir))
    panel = min_history(complete_years(panel.join(caps, ["cik", "quarter"]).repartition("cik")))
    return sinks.write_and_read(conform(panel, RAW_PANEL_SCHEMA), output_path(spark, data_dir, "raw_panel"))
