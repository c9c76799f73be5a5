"""Jobs over the raw filing facts: cleaning, ingest into per-statement sets, pivots."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpanel.functions.scalars import parse_yyyymmdd
from ledgerpanel.operators import filings as ops
from ledgerpanel.operators.cleaning import drop_sparse_rows
from ledgerpanel.plans.common import input_version, output_path, tables
from ledgerpanel.sources import fact_store, sinks
from ledgerpanel.sources.files import DUMP_KINDS
from ledgerpanel.sources.sinks import path_exists
from ledgerpanel.streaming import ingest

_FACTS_LOCK = threading.Lock()


def clean_presentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main-statement presentation lines, de-duplicated, without layout columns."""
    return ops.clean_presentation(tables(spark, data_dir).filing_pre)


def clean_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Official monetary tag dictionary entries."""
    return ops.clean_tags(tables(spark, data_dir).filing_tag)


def clean_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parent-company facts with tag and value, de-duplicated."""
    return ops.clean_numbers(tables(spark, data_dir).filing_num)


def flow_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period facts of the main income tags with filer data, in USD millions."""
    t = tables(spark, data_dir)
    return ops.flow_facts(t.filing_num, t.filing_sub)


def frequent_tags(spark: SparkSession, data_dir: str, min_count: int = 100000) -> DataFrame:
    """Facts whose tag occurs more than ``min_count`` times."""
    return ops.frequent_tags(tables(spark, data_dir).filing_num, min_count)


def pivot_income_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income tags as columns per filing, period end and period length."""
    return ops.pivot_income_facts(tables(spark, data_dir).filing_num)


def merge_equity_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equity per filing and date from its two synonym tags."""
    return ops.merge_equity_synonyms(tables(spark, data_dir).filing_num)


def total_or_parts_sga(spark: SparkSession, data_dir: str) -> DataFrame:
    """SG&A: the reported total, else its parts."""
    return ops.total_or_parts_sga(tables(spark, data_dir).filing_num)


def dedupe_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fact per filing, co-registrant, report, date, unit, length, tag and version."""
    t = tables(spark, data_dir)
    return ops.dedupe_facts(t.filing_num, t.filing_pre)


def normalize_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Costs positive, payments negative."""
    return ops.normalize_signs(tables(spark, data_dir).filing_num)


def spread_closing_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing cash as an end-of-period item of every cash-flow period length."""
    return ops.spread_closing_cash(tables(spark, data_dir).filing_num)


def load_statement_facts(spark: SparkSession, store: str, stmts: list[str], quarters: list[str] | None = None) -> DataFrame:
    """The stored facts of some statements, all quarters as one set or only some filing quarters.

    ``stmt`` and the filing quarter are partition columns of the store, so
    the filters skip whole folders before any file is opened.
    """
    facts = fact_store.read_facts(spark, store).where(F.col("stmt").isin(stmts))
    if quarters:
        facts = facts.where(F.col("filed_quarter").isin(quarters))
    return facts.select(*ops.FACT_COLUMNS)


def ingest_filing_facts(spark: SparkSession, data_dir: str, quarters: list[str] | None = None) -> DataFrame:
    """Load filing tables, keep 10-K and 10-Q facts passing the filters, store them by statement and filing quarter.

    ``quarters`` (``YYYYQn`` filing quarters) limits a re-run to those
    quarters: it writes and replaces their stored facts and no others.
    """
    t = tables(spark, data_dir)
    sub = t.filing_sub
    if quarters:
        sub = sub.where(ops.filing_quarter("filed").isin(quarters))
    facts = ops.statement_facts(sub, t.filing_pre, t.filing_tag, t.filing_num)
    store = output_path(spark, data_dir, "facts/versioned")
    fact_store.write_facts(facts, store, quarters)
    return fact_store.read_facts(spark, store).select(*ops.FACT_COLUMNS)


def stored_facts(spark: SparkSession, data_dir: str, stmts: list[str]) -> DataFrame:
    """The facts of some statements from a store that is built once and then read by every job that reuses it.

    New input files, or files with new contents, lead to a new store.
    """
    version = input_version(spark, data_dir, ["filing_sub", "filing_pre", "filing_tag", "filing_num"])
    path = output_path(spark, data_dir, f"facts/of-{version}")
    with _FACTS_LOCK:  # jobs may run in parallel threads
        if not path_exists(spark, f"{path}/manifests"):
            t = tables(spark, data_dir)
            fact_store.write_facts(ops.statement_facts(t.filing_sub, t.filing_pre, t.filing_tag, t.filing_num), path)
    return load_statement_facts(spark, path, stmts)


def stream_ingest_filing_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest as file streams over all four landed tables, in whatever order their files arrive.

    Produces the same stored statement facts as :func:`ingest_filing_facts`;
    running it again processes only files that arrived since, and the facts
    that waited for them.
    """
    sources = {table: f"{data_dir.rstrip('/')}/{table}*.parquet" for table in DUMP_KINDS.values()}
    return _streamed(spark, sources, output_path(spark, data_dir, "streamed"), dumps=False)


def ingest_dump_folders(spark: SparkSession, folder: str) -> DataFrame:
    """The stored facts of quarterly folders with tab-separated sub, num, pre and tag files, new files included.

    Lines that cannot be read are set aside with their file and the reason,
    see :func:`damaged_dump_lines`.
    """
    return _streamed(spark, ingest.dump_sources(folder), output_path(spark, folder, "dumps"), dumps=True)


def damaged_dump_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``file, line, reason, kind`` of the lines that :func:`ingest_dump_folders` set aside."""
    return ingest.open_store(spark, output_path(spark, folder, "dumps") + "/store").read("damaged")


def _streamed(spark: SparkSession, sources: dict[str, str], path: str, dumps: bool) -> DataFrame:
    return ingest.ingest(spark, sources, f"{path}/store", f"{path}/checkpoints", dumps).read("facts").select(*ops.FACT_COLUMNS)


# ---- as-reported wide statements -----------------------------------------------------------------

REPORTED_STATEMENTS = ["IS", "EQ", "BS", "CF"]
# Synonym groups merged into one column: the first present tag wins.
SYNONYMS = {
    "Equity": ["StockholdersEquity", "StockholdersEquityIncludingPortionAttributableToNoncontrollingInterest"],
    "NetIncome": ["NetIncomeLoss", "ProfitLoss", "NetIncomeLossAvailableToCommonStockholdersBasic"],
    "Cash_Equivalents": ["CashAndCashEquivalentsAtCarryingValue",
                         "CashCashEquivalentsRestrictedCashAndRestrictedCashEquivalents"],
    "CurrentLiabilities": ["LiabilitiesCurrent", "OtherLiabilitiesCurrent"],
    "AddlPaidInCapital": ["AdditionalPaidInCapital", "AdditionalPaidInCapitalCommonStock"],
}


def reported_facts(sub: DataFrame, pre: DataFrame, tag: DataFrame, num: DataFrame) -> DataFrame:
    """Cleaned facts with their statement and filer data: clean lines, official tags, parent values."""
    lines = ops.clean_presentation(pre).join(ops.clean_tags(tag).select("tag", "version"), ["tag", "version"], "left_semi")
    values = ops.clean_numbers(num).where(F.col("uom") == "USD")
    facts = values.join(lines.select("adsh", "tag", "version", "stmt").distinct(), ["adsh", "tag", "version"], "inner")
    filers = sub.select("adsh", "cik", "name", "sic", "form", "fy", "fp", "filed")
    return facts.join(filers, "adsh", "inner")


def reported_statement(facts: DataFrame, stmt: str, tags: list[str], max_missing: int = 20) -> DataFrame:
    """One statement as a wide table: one column per frequent tag, sparse rows removed, synonyms merged.

    Duplicate facts are averaged; ``qtrs`` is part of the row key so
    quarterly and year-to-date values never mix. Rows with ``max_missing``
    or more missing measures are dropped.
    """
    keys = ["adsh", "cik", "name", "sic", "form", "fy", "fp", "filed", "ddate", "qtrs"]
    wide = ops.pivot_tags(facts.where(F.col("stmt") == stmt), keys, tags)
    if tags:
        wide = drop_sparse_rows(wide, tags, max_missing)
    merged = {}
    for name, group in SYNONYMS.items():
        present = [g for g in group if g in tags]
        if present:
            merged[name] = F.coalesce(*[F.col(f"`{g}`") for g in present])
    if stmt == "IS" and ops.SGA_TAGS["total"] in tags:
        parts = [F.col(f"`{ops.SGA_TAGS[p]}`") if ops.SGA_TAGS[p] in tags else F.lit(None).cast("double") for p in ("ga", "selling")]
        merged["SGA"] = ops.total_or_parts(F.col(f"`{ops.SGA_TAGS['total']}`"), *parts)
    if merged:
        wide = wide.withColumns(merged)
    return wide.withColumn("period_end", parse_yyyymmdd("ddate"))


def build_reported_statements(spark: SparkSession, data_dir: str, min_share: float = 0.05, max_missing: int = 20) -> DataFrame:
    """As-reported wide income, equity, balance and flow tables, written; returns one summary row each.

    A tag is pivoted when it has more facts than ``min_share`` of the
    statement's filings, so the column set scales with the data. Only that
    bounded tag list reaches the driver.
    """
    t = tables(spark, data_dir)
    facts = reported_facts(t.filing_sub, t.filing_pre, t.filing_tag, t.filing_num).persist()
    per_stmt = facts.groupBy("stmt").agg(F.count_distinct("adsh").alias("filings"))
    tag_counts = facts.groupBy("stmt", "tag").count().join(per_stmt, "stmt")
    frequent = tag_counts.where(F.col("count") > F.col("filings") * F.lit(min_share)).select("stmt", "tag").collect()
    summaries = []
    for stmt in REPORTED_STATEMENTS:
        tags = sorted(r["tag"] for r in frequent if r["stmt"] == stmt)
        wide = reported_statement(facts, stmt, tags, max_missing)
        stored = sinks.write_and_read(wide, output_path(spark, data_dir, f"reported/{stmt}"))
        summaries.append(
            stored.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("cik").alias("companies")).select(
                F.lit(stmt).alias("stmt"), "rows", "companies", F.lit(len(tags)).alias("measures")
            )
        )
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    facts.unpersist()
    return out


# ---- SQL statements of the same results, for checking the jobs against DuckDB ----------------

CLEAN_PRESENTATION_SQL = """
SELECT DISTINCT adsh, report, line, stmt, tag, version FROM filing_pre WHERE inpth = 0 AND negating = 0
"""

CLEAN_TAGS_SQL = """
SELECT DISTINCT tag, version, custom, abstract, datatype, iord, crdr, tlabel, doc FROM filing_tag
WHERE datatype = 'monetary' AND custom = 0 AND contains(version, 'us-gaap')
  AND tag IS NOT NULL AND version IS NOT NULL AND custom IS NOT NULL AND abstract IS NOT NULL
  AND datatype IS NOT NULL AND iord IS NOT NULL AND crdr IS NOT NULL AND tlabel IS NOT NULL AND doc IS NOT NULL
"""

CLEAN_NUMBERS_SQL = """
SELECT DISTINCT adsh, tag, version, coreg, ddate, qtrs, uom, value FROM filing_num
WHERE coreg IS NULL AND tag IS NOT NULL AND value IS NOT NULL
"""

FLOW_FACTS_SQL = """
SELECT n.adsh, s.cik, s.name, s.fy, s.fp, s.form, n.tag, n.ddate, n.qtrs, n.value / 1000000.0 AS value_musd
FROM filing_num n JOIN filing_sub s ON n.adsh = s.adsh
WHERE n.tag IN ('Revenues', 'RevenueFromContractWithCustomerExcludingAssessedTax', 'SalesRevenueNet', 'CostOfRevenue',
                'GrossProfit', 'OperatingIncomeLoss', 'NetIncomeLoss')
  AND n.qtrs IS NOT NULL AND n.qtrs <> 0 AND n.coreg IS NULL AND n.uom = 'USD' AND n.value IS NOT NULL
"""

FREQUENT_TAGS_SQL = """
SELECT adsh, tag, version, coreg, ddate, qtrs, uom, value FROM filing_num
WHERE tag IN (SELECT tag FROM filing_num WHERE tag IS NOT NULL GROUP BY tag HAVING count(*) > 100000)
"""

PIVOT_INCOME_FACTS_SQL = """
SELECT adsh, ddate, qtrs,
       avg(value) FILTER (WHERE tag = 'Revenues') AS Revenues,
       avg(value) FILTER (WHERE tag = 'CostOfRevenue') AS CostOfRevenue,
       avg(value) FILTER (WHERE tag = 'GrossProfit') AS GrossProfit,
       avg(value) FILTER (WHERE tag = 'OperatingIncomeLoss') AS OperatingIncomeLoss,
       avg(value) FILTER (WHERE tag = 'IncomeTaxExpenseBenefit') AS IncomeTaxExpenseBenefit,
       avg(value) FILTER (WHERE tag = 'NetIncomeLoss') AS NetIncomeLoss
FROM filing_num
WHERE coreg IS NULL AND uom = 'USD'
  AND tag IN ('Revenues', 'CostOfRevenue', 'GrossProfit', 'OperatingIncomeLoss', 'IncomeTaxExpenseBenefit', 'NetIncomeLoss')
GROUP BY adsh, ddate, qtrs
"""

MERGE_EQUITY_SYNONYMS_SQL = """
WITH w AS (
    SELECT adsh, ddate,
           avg(value) FILTER (WHERE tag = 'StockholdersEquity') AS parent_equity,
           avg(value) FILTER (WHERE tag = 'StockholdersEquityIncludingPortionAttributableToNoncontrollingInterest') AS total_equity
    FROM filing_num
    WHERE coreg IS NULL AND uom = 'USD' AND qtrs = 0
      AND tag IN ('StockholdersEquity', 'StockholdersEquityIncludingPortionAttributableToNoncontrollingInterest')
    GROUP BY adsh, ddate
)
SELECT adsh, ddate, parent_equity, total_equity, coalesce(parent_equity, total_equity) AS equity FROM w
"""

TOTAL_OR_PARTS_SGA_SQL = """
WITH w AS (
    SELECT adsh, ddate, qtrs,
           avg(value) FILTER (WHERE tag = 'SellingGeneralAndAdministrativeExpense') AS total,
           avg(value) FILTER (WHERE tag = 'GeneralAndAdministrativeExpense') AS ga,
           avg(value) FILTER (WHERE tag = 'SellingAndMarketingExpense') AS selling
    FROM filing_num
    WHERE coreg IS NULL AND uom = 'USD'
      AND tag IN ('SellingGeneralAndAdministrativeExpense', 'GeneralAndAdministrativeExpense', 'SellingAndMarketingExpense')
    GROUP BY adsh, ddate, qtrs
)
SELECT adsh, ddate, qtrs, coalesce(total, coalesce(ga, 0) + coalesce(selling, 0)) AS sga FROM w
"""

DEDUPE_FACTS_SQL = """
WITH j AS (
    SELECT n.adsh, n.coreg, p.report, n.ddate, n.uom, n.qtrs, n.tag, n.version, p.stmt, p.line, n.value
    FROM filing_num n JOIN filing_pre p ON n.adsh = p.adsh AND n.tag = p.tag AND n.version = p.version
    WHERE NOT coalesce(p.stmt = 'CF' AND n.qtrs > 4, false)
), r AS (
    SELECT *, row_number() OVER (PARTITION BY adsh, coreg, report, ddate, uom, qtrs, tag, version
                                 ORDER BY line, value NULLS LAST) AS rn
    FROM j
)
SELECT adsh, coreg, report, ddate, uom, qtrs, tag, version, stmt, line, value FROM r WHERE rn = 1
"""

NORMALIZE_SIGNS_SQL = """
SELECT adsh, tag, version, coreg, ddate, qtrs, uom,
       CASE WHEN tag IN ('CostOfRevenue', 'CostOfGoodsAndServicesSold', 'SellingGeneralAndAdministrativeExpense',
                         'GeneralAndAdministrativeExpense', 'SellingAndMarketingExpense',
                         'ProceedsFromIssuanceOfCommonStock', 'DepreciationDepletionAndAmortization') THEN abs(value)
            WHEN tag IN ('PaymentsToAcquirePropertyPlantAndEquipment', 'PaymentsOfDividends', 'RepaymentsOfLongTermDebt')
                 THEN -abs(value)
            ELSE value END AS value
FROM filing_num
"""

SPREAD_CLOSING_CASH_SQL = """
WITH cash AS (
    SELECT adsh, ddate, uom, value FROM filing_num
    WHERE coreg IS NULL AND tag = 'CashAndCashEquivalentsAtCarryingValue' AND qtrs = 0
), lengths AS (
    SELECT DISTINCT adsh, ddate, qtrs FROM filing_num
    WHERE coreg IS NULL AND starts_with(tag, 'NetCashProvidedByUsedIn') AND qtrs > 0
)
SELECT c.adsh, 'CashAndCashEquivalentsEndOfPeriod' AS tag, c.ddate, l.qtrs, c.uom, c.value
FROM cash c JOIN lengths l ON c.adsh = l.adsh AND c.ddate = l.ddate
"""

INGEST_FILING_FACTS_SQL = """
SELECT DISTINCT n.adsh, s.cik, s.form, s.fy, s.fp, s.filed, p.stmt, p.report, p.line, n.tag, n.version,
       n.ddate, n.qtrs, n.uom, n.value, p.negating
FROM filing_num n
JOIN filing_sub s ON n.adsh = s.adsh
JOIN filing_pre p ON n.adsh = p.adsh AND n.tag = p.tag AND n.version = p.version
WHERE s.form IN ('10-K', '10-Q') AND p.inpth = 0 AND n.coreg IS NULL AND n.uom = 'USD' AND n.value IS NOT NULL
  AND n.ddate = s.period
  AND EXISTS (SELECT 1 FROM filing_tag t WHERE t.tag = n.tag AND t.version = n.version AND t.custom = 0)
"""
