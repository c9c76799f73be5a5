"""Long-format filing facts: cleaning, filtering, pivots and synonym merges.

The four landed tables are ``filing_sub`` (one row per filing), ``filing_pre``
(where a tag sits in a filing's statements), ``filing_tag`` (the tag
dictionary) and ``filing_num`` (one row per reported value, the largest).
Every operator here is a filter, a join on filing keys or a hash
aggregation with a partial (map-side) phase, so a tag that holds a large
share of all facts is pre-aggregated before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerpanel.functions.scalars import parse_yyyymmdd

# Tags whose values are costs, proceeds or depreciation: reported as positive amounts.
POSITIVE_TAGS = [
    "CostOfRevenue", "CostOfGoodsAndServicesSold", "SellingGeneralAndAdministrativeExpense",
    "GeneralAndAdministrativeExpense", "SellingAndMarketingExpense", "ProceedsFromIssuanceOfCommonStock",
    "DepreciationDepletionAndAmortization",
]
# Tags whose values are payments: reported as negative amounts.
NEGATIVE_TAGS = ["PaymentsToAcquirePropertyPlantAndEquipment", "PaymentsOfDividends", "RepaymentsOfLongTermDebt"]

# Income tags pulled as period facts, in USD millions.
FLOW_TAGS = [
    "Revenues", "RevenueFromContractWithCustomerExcludingAssessedTax", "SalesRevenueNet", "CostOfRevenue",
    "GrossProfit", "OperatingIncomeLoss", "NetIncomeLoss",
]
# Income tags pivoted into one column each.
PIVOT_INCOME_TAGS = [
    "Revenues", "CostOfRevenue", "GrossProfit", "OperatingIncomeLoss", "IncomeTaxExpenseBenefit", "NetIncomeLoss",
]
# Equity: the parent-only figure first, then the one including minority interest.
EQUITY_TAGS = {"parent_equity": "StockholdersEquity",
               "total_equity": "StockholdersEquityIncludingPortionAttributableToNoncontrollingInterest"}
# SG&A: the reported total, else general-and-administrative plus selling.
SGA_TAGS = {"total": "SellingGeneralAndAdministrativeExpense", "ga": "GeneralAndAdministrativeExpense",
            "selling": "SellingAndMarketingExpense"}

CLOSING_CASH_TAG = "CashAndCashEquivalentsAtCarryingValue"
CLOSING_CASH_ITEM = "CashAndCashEquivalentsEndOfPeriod"
FLOW_TOTAL_PREFIX = "NetCashProvidedByUsedIn"

PRE_KEEP = ["adsh", "report", "line", "stmt", "tag", "version"]
TAG_COLUMNS = ["tag", "version", "custom", "abstract", "datatype", "iord", "crdr", "tlabel", "doc"]
NUM_COLUMNS = ["adsh", "tag", "version", "coreg", "ddate", "qtrs", "uom", "value"]
FACT_COLUMNS = ["adsh", "cik", "form", "fy", "fp", "filed", "stmt", "report", "line", "tag", "version",
                "ddate", "qtrs", "uom", "value", "negating"]
MAIN_FORMS = ["10-K", "10-Q"]


def clean_presentation(pre: DataFrame) -> DataFrame:
    """Main-statement lines (not parenthetical, not negated) without layout columns, de-duplicated."""
    return pre.where((F.col("inpth") == 0) & (F.col("negating") == 0)).select(*PRE_KEEP).distinct()


def clean_tags(tag: DataFrame) -> DataFrame:
    """Official monetary dictionary entries: non-custom, fully populated, standard taxonomy."""
    full = F.lit(True)
    for c in tag.columns:
        full = full & F.col(c).isNotNull()
    return (
        tag.where(
            (F.col("datatype") == "monetary") & (F.col("custom") == 0) & F.col("version").contains("us-gaap") & full
        )
        .select(*TAG_COLUMNS)
        .distinct()
    )


def clean_numbers(num: DataFrame) -> DataFrame:
    """Parent-company facts (``coreg`` null) with tag and value present, de-duplicated."""
    return (
        num.where(F.col("coreg").isNull() & F.col("tag").isNotNull() & F.col("value").isNotNull())
        .select(*NUM_COLUMNS)
        .distinct()
    )


def parent_usd(num: DataFrame) -> DataFrame:
    """Parent-company facts in US dollars."""
    return num.where(F.col("coreg").isNull() & (F.col("uom") == "USD"))


def flow_facts(num: DataFrame, sub: DataFrame, tags: list[str] = FLOW_TAGS) -> DataFrame:
    """Period facts of the chosen tags with filer data, in USD millions; repeats stay."""
    facts = parent_usd(num).where(
        F.col("tag").isin(tags) & F.col("qtrs").isNotNull() & (F.col("qtrs") != 0) & F.col("value").isNotNull()
    )
    joined = facts.join(sub.select("adsh", "cik", "name", "fy", "fp", "form"), "adsh", "inner")
    return joined.select(
        "adsh", "cik", "name", "fy", "fp", "form", "tag", "ddate", "qtrs", (F.col("value") / 1e6).alias("value_musd")
    )


def frequent_tags(num: DataFrame, min_count: int = 100000) -> DataFrame:
    """Facts whose tag occurs strictly more than ``min_count`` times in the whole table.

    The per-tag count is a hash aggregation with map-side partial counts, so
    a hot tag costs one row per task before the shuffle. At most
    rows / min_count tags qualify; adaptive execution broadcasts that set
    when it is small and splits skewed partitions otherwise.
    """
    counts = num.where(F.col("tag").isNotNull()).groupBy("tag").count().where(F.col("count") > min_count)
    return num.join(counts.select("tag"), "tag", "left_semi").select(*NUM_COLUMNS)


def pivot_tags(facts: DataFrame, keys: list[str], tags: dict[str, str] | list[str]) -> DataFrame:
    """One column per tag holding the mean of its non-null values per key.

    Only keys with at least one fact of the listed tags appear; duplicate and
    conflicting facts are averaged. Written as conditional averages so the
    column set is fixed by the tag list and never depends on the data.
    """
    named = tags if isinstance(tags, dict) else {t: t for t in tags}
    wanted = facts.where(F.col("tag").isin(list(named.values())))
    return wanted.groupBy(*keys).agg(*[F.avg(F.when(F.col("tag") == t, F.col("value"))).alias(n) for n, t in named.items()])


def pivot_income_facts(num: DataFrame) -> DataFrame:
    """Income tags as columns per (adsh, ddate, qtrs), averaging duplicates."""
    return pivot_tags(parent_usd(num), ["adsh", "ddate", "qtrs"], PIVOT_INCOME_TAGS)


def merge_equity_synonyms(num: DataFrame) -> DataFrame:
    """Equity per (adsh, ddate): the parent-only figure if present, else the total one."""
    point = parent_usd(num).where(F.col("qtrs") == 0)
    wide = pivot_tags(point, ["adsh", "ddate"], EQUITY_TAGS)
    return wide.withColumn("equity", F.coalesce("parent_equity", "total_equity"))


def total_or_parts(total: Column | str, *parts: Column | str) -> Column:
    """The reported total, else the sum of the parts with missing parts as zero."""
    as_col = [F.col(p) if isinstance(p, str) else p for p in parts]
    summed = sum((F.coalesce(p, F.lit(0.0)) for p in as_col), F.lit(0.0))
    return F.coalesce(F.col(total) if isinstance(total, str) else total, summed)


def total_or_parts_sga(num: DataFrame) -> DataFrame:
    """SG&A per (adsh, ddate, qtrs): the total, else G&A plus selling."""
    wide = pivot_tags(parent_usd(num), ["adsh", "ddate", "qtrs"], SGA_TAGS)
    return wide.select("adsh", "ddate", "qtrs", total_or_parts("total", "ga", "selling").alias("sga"))


def normalize_signs(num: DataFrame, positive: list[str] = POSITIVE_TAGS, negative: list[str] = NEGATIVE_TAGS) -> DataFrame:
    """Costs, proceeds and depreciation become positive; payments become negative."""
    v = F.col("value")
    signed = F.when(F.col("tag").isin(positive), F.abs(v)).when(F.col("tag").isin(negative), -F.abs(v)).otherwise(v)
    return num.withColumn("value", signed).select(*NUM_COLUMNS)


def dedupe_facts(num: DataFrame, pre: DataFrame, max_qtrs: int = 4) -> DataFrame:
    """One fact per (adsh, coreg, report, ddate, uom, qtrs, tag, version), from the earliest line.

    Remaining ties keep the smallest value, nulls last. A hash aggregation
    of ``min(struct(line, value is null, value, stmt))`` picks the winner with
    partial aggregation instead of sorting each key's rows.
    """
    joined = num.join(pre.select("adsh", "tag", "version", "report", "line", "stmt"), ["adsh", "tag", "version"], "inner")
    long_cf = F.coalesce((F.col("stmt") == "CF") & (F.col("qtrs") > max_qtrs), F.lit(False))
    joined = joined.where(~long_cf)
    keys = ["adsh", "coreg", "report", "ddate", "uom", "qtrs", "tag", "version"]
    best = F.min(F.struct(F.col("line"), F.col("value").isNull().alias("vnull"), F.col("value"), F.col("stmt")))
    return joined.groupBy(*keys).agg(best.alias("b")).select(
        *keys, F.col("b.stmt").alias("stmt"), F.col("b.line").alias("line"), F.col("b.value").alias("value")
    )


def spread_closing_cash(num: DataFrame) -> DataFrame:
    """Closing cash copied to every cash-flow period length of the same filing and date."""
    parent = num.where(F.col("coreg").isNull())
    cash = parent.where((F.col("tag") == CLOSING_CASH_TAG) & (F.col("qtrs") == 0)).select("adsh", "ddate", "uom", "value")
    lengths = (
        parent.where(F.col("tag").startswith(FLOW_TOTAL_PREFIX) & (F.col("qtrs") > 0))
        .select("adsh", "ddate", "qtrs")
        .distinct()
    )
    return cash.join(lengths, ["adsh", "ddate"], "inner").select(
        "adsh", F.lit(CLOSING_CASH_ITEM).alias("tag"), "ddate", "qtrs", "uom", "value"
    )


def filing_quarter(filed: Column | str = "filed") -> Column:
    """Filing quarter of a ``yyyymmdd`` filing date as ``YYYYQn`` (the storage partition)."""
    d = parse_yyyymmdd(filed)
    return F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string"))


def usable_numbers(num: DataFrame) -> DataFrame:
    """Values of the main registrant in US dollars, the only ones that can become statement facts."""
    return parent_usd(num).where(F.col("value").isNotNull())


def statement_facts(sub: DataFrame, pre: DataFrame, tag: DataFrame, num: DataFrame, forms: list[str] = MAIN_FORMS) -> DataFrame:
    """Facts of 10-K and 10-Q filings that pass the filing filters, one row per statement line.

    Filters: the report's own period (``ddate`` = ``period``), the main
    registrant, a US-dollar unit, a present value and an official tag
    (a dictionary row with ``custom`` = 0). Filters run before the joins so
    only surviving facts are shuffled.
    """
    subs = sub.where(F.col("form").isin(forms)).select("adsh", "cik", "form", "fy", "fp", "filed", "period")
    lines = pre.where(F.col("inpth") == 0).select("adsh", "tag", "version", "stmt", "report", "line", "negating")
    official = tag.where(F.col("custom") == 0).select("tag", "version").distinct()
    facts = usable_numbers(num).join(official, ["tag", "version"], "left_semi")
    facts = facts.join(subs, "adsh", "inner").where(F.col("ddate") == F.col("period"))
    facts = facts.join(lines, ["adsh", "tag", "version"], "inner")
    return facts.select(*FACT_COLUMNS).distinct()
