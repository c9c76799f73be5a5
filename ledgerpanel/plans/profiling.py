"""Profiling and accounting-check jobs over the landed and standardized tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpanel.operators import profiling as ops
from ledgerpanel.operators.market import melt_caps
from ledgerpanel.plans.common import output_path, tables
from ledgerpanel.plans.panel import MARKET_CAPS_SQL
from ledgerpanel.schemas import BALANCE_MEASURES, CASHFLOW_MEASURES, INCOME_MEASURES
from ledgerpanel.sources import sinks

FILING_TABLES = ["filing_sub", "filing_pre", "filing_tag", "filing_num"]
SHARES_TAG = "EntityCommonStockSharesOutstanding"


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and share per column of the standardized balance sheet."""
    return ops.missing_profile(tables(spark, data_dir).std_balance)


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated rows per filing table."""
    t = tables(spark, data_dir)
    return ops.union_all([ops.duplicate_count(n, getattr(t, n)) for n in FILING_TABLES])


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct companies, industry groups, filings, tags and company-ticker pairs."""
    t = tables(spark, data_dir)
    return ops.distinct_counts(t.filing_sub, t.filing_num, t.cap_sheet.select("cik", "ticker"))


def describe_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of close and volume, and the ticker frequency summary."""
    return ops.describe(tables(spark, data_dir).price_bars, ["close", "volume"], ["ticker"])


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of each balance-sheet measure."""
    return ops.box_stats(tables(spark, data_dir).std_balance, BALANCE_MEASURES)


def cap_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of the quarterly market caps."""
    return ops.histogram(melt_caps(tables(spark, data_dir).cap_sheet), "market_cap", bins)


def form_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each filing form."""
    return tables(spark, data_dir).filing_sub.groupBy("form").agg(F.count(F.lit(1)).alias("rows"))


def max_share_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest per-company deviation of reported shares outstanding."""
    t = tables(spark, data_dir)
    facts = t.filing_num.where((F.col("tag") == SHARES_TAG) & F.col("value").isNotNull()).join(
        t.filing_sub.select("adsh", "cik"), "adsh"
    )
    return ops.max_group_stddev(facts, "cik", "value").select("companies", "max_stddev", "cik")


def rows_at_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance-sheet rows tied for the largest total assets."""
    bs = tables(spark, data_dir).std_balance
    return ops.rows_at_max(bs, "Assets").select("adsh", "cik", "name", "date", "Assets")


def validate_balance_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error categories of the balance-sheet identities with counts and shares."""
    return ops.validate_identities(tables(spark, data_dir).std_balance.distinct())


def complete_asset_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single missing term of Assets = current + non-current, per row."""
    out = ops.complete_identity(tables(spark, data_dir).std_balance, "Assets", "AssetsCurrent", "AssetsNoncurrent")
    return out.select(
        "adsh", "qtrs", F.col("_t").alias("assets"), F.col("_a").alias("assets_current"), F.col("_b").alias("assets_noncurrent")
    )


def repair_tax_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income tax with its sign repaired where pre-tax plus tax gives continuing income."""
    inc = tables(spark, data_dir).std_income
    return inc.select("adsh", "qtrs", ops.repair_sign(inc, "PretaxIncomeLoss", "IncomeTaxExpense", "ContinuingIncomeLoss").alias("tax"))


def build_statement_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete-case extracts of the three statements, written; returns rows and companies per extract."""
    t = tables(spark, data_dir)
    specs = [("BS", t.std_balance, BALANCE_MEASURES, False), ("IS", t.std_income, INCOME_MEASURES, True),
             ("CF", t.std_cashflow, CASHFLOW_MEASURES, True)]
    parts = []
    for stmt, df, measures, ytd in specs:
        stored = sinks.write_and_read(ops.complete_case_extract(df, measures, ytd), output_path(spark, data_dir, f"extracts/{stmt}"))
        parts.append(
            stored.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("cik").alias("companies")).select(
                F.lit(stmt).alias("stmt"), "rows", "companies"
            )
        )
    return ops.union_all(parts)


# ---- SQL statements of the same results, for checking the jobs against DuckDB ----------------

_BS = ["adsh", "cik", "name", "form", "fye", "fy", "fp", "date", "filed", "coreg", "report", "ddate", "qtrs"] + BALANCE_MEASURES

MISSING_PROFILE_SQL = "WITH t AS (SELECT count(*) AS n FROM std_balance)\n" + "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS \"column\", count_if({c} IS NULL) AS nulls, CASE WHEN (SELECT n FROM t) > 0 THEN count_if({c} IS NULL) / (SELECT n FROM t) END AS share FROM std_balance" for c in _BS]
    + ["SELECT '*' AS \"column\", count_if(" + " OR ".join(f"{c} IS NULL" for c in _BS) + ") AS nulls, CASE WHEN (SELECT n FROM t) > 0 THEN count_if(" + " OR ".join(f"{c} IS NULL" for c in _BS) + ") / (SELECT n FROM t) END AS share FROM std_balance"]
)

DUPLICATE_COUNT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", (SELECT count(*) FROM {t}) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated"
    for t in FILING_TABLES
)

DISTINCT_COUNTS_SQL = """
SELECT 'companies' AS measure, (SELECT count(DISTINCT cik) FROM filing_sub) AS value
UNION ALL SELECT 'industry_groups', (SELECT count(DISTINCT substr(lpad(CAST(sic AS VARCHAR), 4, '0'), 1, 2)) FROM filing_sub WHERE sic IS NOT NULL)
UNION ALL SELECT 'filings', (SELECT count(DISTINCT adsh) FROM filing_sub)
UNION ALL SELECT 'tags', (SELECT count(DISTINCT tag) FROM filing_num)
UNION ALL SELECT 'ticker_pairs', (SELECT count(*) FROM (SELECT DISTINCT cik, ticker FROM cap_sheet WHERE cik IS NOT NULL AND ticker IS NOT NULL))
"""

DESCRIBE_PRICES_SQL = """
SELECT 'close' AS "column", count(close) AS count, avg(close) AS mean, stddev_samp(close) AS std, min(close) AS min,
       quantile_cont(close, 0.25) AS q25, quantile_cont(close, 0.5) AS q50, quantile_cont(close, 0.75) AS q75, max(close) AS max,
       CAST(NULL AS BIGINT) AS "unique", CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq
FROM price_bars
UNION ALL
SELECT 'volume', count(volume), avg(volume), stddev_samp(volume), min(volume), quantile_cont(volume, 0.25),
       quantile_cont(volume, 0.5), quantile_cont(volume, 0.75), max(volume), NULL, NULL, NULL
FROM price_bars
UNION ALL
SELECT 'ticker', (SELECT count(ticker) FROM price_bars), NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       (SELECT count(DISTINCT ticker) FROM price_bars), t.ticker, t.n
FROM (SELECT ticker, count(*) AS n FROM price_bars WHERE ticker IS NOT NULL GROUP BY ticker ORDER BY n DESC, ticker LIMIT 1) t
"""

BOX_STATS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{m}' AS measure, q.q1, q.median, q.q3, q.q1 - 1.5 * (q.q3 - q.q1) AS low, q.q3 + 1.5 * (q.q3 - q.q1) AS high,
       (SELECT count(*) FROM std_balance b WHERE b.{m} < q.q1 - 1.5 * (q.q3 - q.q1) OR b.{m} > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM (SELECT quantile_cont({m}, 0.25) AS q1, quantile_cont({m}, 0.5) AS median, quantile_cont({m}, 0.75) AS q3 FROM std_balance) q"""
    for m in BALANCE_MEASURES
)

FORM_VALUE_COUNTS_SQL = "SELECT form, count(*) AS rows FROM filing_sub GROUP BY form"

MAX_SHARE_STDDEV_SQL = """
WITH per AS (
    SELECT s.cik, stddev_samp(n.value) AS sd FROM filing_num n JOIN filing_sub s ON n.adsh = s.adsh
    WHERE n.tag = 'EntityCommonStockSharesOutstanding' AND n.value IS NOT NULL GROUP BY s.cik
), ok AS (SELECT * FROM per WHERE sd IS NOT NULL AND NOT isnan(sd))
SELECT count(*) AS companies, max(sd) AS max_stddev, arg_min(cik, struct_pack(a := -sd, b := cik)) AS cik FROM ok
"""

ROWS_AT_MAX_SQL = "SELECT adsh, cik, name, date, Assets FROM std_balance WHERE Assets = (SELECT max(Assets) FROM std_balance)"

VALIDATE_BALANCE_SHEET_SQL = """
WITH b AS (SELECT DISTINCT * FROM std_balance),
terms AS (
    SELECT 'current_split' AS "check", Assets AS l, AssetsCurrent + AssetsNoncurrent AS r FROM b
    UNION ALL SELECT 'liability_split', Liabilities, LiabilitiesCurrent + LiabilitiesNoncurrent FROM b
    UNION ALL SELECT 'balance', LiabilitiesAndEquity, Liabilities + Equity FROM b
    UNION ALL SELECT 'totals', Assets, LiabilitiesAndEquity FROM b
), c AS (
    SELECT "check", CAST(CASE WHEN l IS NULL OR r IS NULL OR l = 0 THEN NULL
                              WHEN abs(l - r) / abs(l) = 0 THEN 0 WHEN abs(l - r) / abs(l) < 0.01 THEN 1
                              WHEN abs(l - r) / abs(l) < 0.05 THEN 5 WHEN abs(l - r) / abs(l) < 0.10 THEN 10 ELSE 99 END AS INTEGER) AS category
    FROM terms
)
SELECT "check", category, count(*) AS rows, count(*) / sum(count(*)) OVER (PARTITION BY "check") AS share
FROM c GROUP BY "check", category
"""

COMPLETE_ASSET_IDENTITY_SQL = """
SELECT adsh, qtrs, coalesce(Assets, AssetsCurrent + AssetsNoncurrent) AS assets,
       coalesce(AssetsCurrent, Assets - AssetsNoncurrent) AS assets_current,
       coalesce(AssetsNoncurrent, Assets - AssetsCurrent) AS assets_noncurrent
FROM std_balance
"""

REPAIR_TAX_SIGN_SQL = """
SELECT adsh, qtrs,
       CASE WHEN PretaxIncomeLoss + IncomeTaxExpense = ContinuingIncomeLoss
                 AND PretaxIncomeLoss - IncomeTaxExpense <> ContinuingIncomeLoss THEN -IncomeTaxExpense
            ELSE IncomeTaxExpense END AS tax
FROM std_income
"""

_YTD = "(fp = 'Q1' OR (fp = 'Q2' AND qtrs = 2) OR (fp = 'Q3' AND qtrs = 3) OR (fp = 'FY' AND qtrs = 4))"

BUILD_STATEMENT_EXTRACTS_SQL = f"""
SELECT 'BS' AS stmt, count(*) AS rows, count(DISTINCT cik) AS companies FROM (SELECT DISTINCT * FROM std_balance)
WHERE {" AND ".join(f"{m} IS NOT NULL" for m in BALANCE_MEASURES)}
UNION ALL
SELECT 'IS', count(*), count(DISTINCT cik) FROM (SELECT DISTINCT * FROM std_income)
WHERE {_YTD} AND {" AND ".join(f"{m} IS NOT NULL" for m in INCOME_MEASURES)}
UNION ALL
SELECT 'CF', count(*), count(DISTINCT cik) FROM (SELECT DISTINCT * FROM std_cashflow)
WHERE {_YTD} AND {" AND ".join(f"{m} IS NOT NULL" for m in CASHFLOW_MEASURES)}
"""

CAP_HISTOGRAM_SQL = f"""
WITH v AS (SELECT market_cap FROM ({MARKET_CAPS_SQL})),
r AS (SELECT min(market_cap) AS lo, max(market_cap) AS hi, (max(market_cap) - min(market_cap)) / 20.0 AS w FROM v),
b AS (
    SELECT CAST(CASE WHEN r.hi = r.lo THEN 1 ELSE least(floor((v.market_cap - r.lo) / r.w) + 1, 20) END AS INTEGER) AS bin
    FROM v, r
), c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
grid AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 21))
SELECT grid.bin, r.lo + (grid.bin - 1) * r.w AS lower, r.lo + (grid.bin - 1) * r.w + r.w AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS rows
FROM grid CROSS JOIN r LEFT JOIN c ON grid.bin = c.bin
"""
