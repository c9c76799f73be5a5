"""Standardized statements to a filing-level financials table.

Cleans, selects year-to-date flows, de-cumulates income to quarters and
joins the three statements per filing, adding industry group, quarter and
year.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerpanel.functions.scalars import industry_group, is_ytd, quarter_label
from ledgerpanel.schemas import BALANCE_MEASURES, CASHFLOW_MEASURES, INCOME_MEASURES

STATEMENT_JOIN_KEYS = ["adsh", "cik", "name", "fy", "fp", "date", "filed", "ddate"]
DROPPED_META = ["coreg", "report", "form", "fye", "qtrs"]
FIRST_YEAR, LAST_YEAR = 2010, 2024

FINANCIAL_COLUMNS = (
    ["cik", "name", "date", "filed", "quarter", "year", "afs", "sic_2d"]
    + BALANCE_MEASURES
    + INCOME_MEASURES
    + CASHFLOW_MEASURES
)


def select_ytd(df: DataFrame) -> DataFrame:
    """Year-to-date rows: any Q1, Q2 with 2 quarters, Q3 with 3, FY with 4."""
    return df.where(is_ytd())


def filter_years(df: DataFrame, col: str = "date", first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Inclusive year range on a date column, written as a date range so it reaches the scan."""
    return df.where(F.col(col).between(F.make_date(F.lit(first), F.lit(1), F.lit(1)), F.make_date(F.lit(last), F.lit(12), F.lit(31))))


def clean_statement(df: DataFrame, ytd: bool) -> DataFrame:
    """Drop layout metadata, remove repeated rows and keep 2010 to 2024."""
    if ytd:
        df = select_ytd(df)
    return filter_years(df.drop(*DROPPED_META).distinct())


def decumulate(
    df: DataFrame,
    cols: list[str],
    by: tuple[str, ...] = ("cik", "fy"),
    order: tuple[str, ...] = ("date", "filed", "adsh"),
) -> DataFrame:
    """Year-to-date values to per-period values within each fiscal year.

    Each value minus the previous row's; the value itself when the previous
    row is missing or null. All columns share one window, so the partition
    is sorted once. Trailing sort keys make the order total when amended or
    renamed copies share a filing.
    """
    tie_break = [c for c in ("name",) if c in df.columns and c not in order]
    w = Window.partitionBy(*by).orderBy(*order, *tie_break, *cols)
    exprs = {c: F.coalesce(F.col(c) - F.lag(c).over(w), F.col(c)) for c in cols}
    return df.withColumns(exprs)


def join_statements(bs: DataFrame, inc: DataFrame, cf: DataFrame, keys: list[str] = STATEMENT_JOIN_KEYS) -> DataFrame:
    """Inner join of the three statements on the filing keys, nulls matching nulls."""

    def nsjoin(left: DataFrame, right: DataFrame) -> DataFrame:
        r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
        cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys])
        return left.join(r, cond, "inner").drop(*[f"_r_{k}" for k in keys])

    return nsjoin(nsjoin(bs, inc), cf)


def attach_filer(df: DataFrame, sub: DataFrame) -> DataFrame:
    """Left join of industry code and filer status from the submissions, by filing."""
    return df.join(sub.select("adsh", "sic", "afs"), "adsh", "left")


def build_financials(bs: DataFrame, inc: DataFrame, cf: DataFrame, sub: DataFrame) -> DataFrame:
    """The filing-level financials: one row per filing with all three statements."""
    bs = clean_statement(bs, ytd=False)
    inc = decumulate(clean_statement(inc, ytd=True), INCOME_MEASURES)
    cf = clean_statement(cf, ytd=True)
    joined = attach_filer(join_statements(bs, inc, cf), sub)
    out = joined.withColumns(
        {
            "sic_2d": industry_group("sic"),
            "quarter": quarter_label("date"),
            "year": F.year("date"),
        }
    )
    return out.select(*FINANCIAL_COLUMNS).distinct()


def latest_per_date(fin: DataFrame, entity: str = "cik") -> DataFrame:
    """One financials row per (entity, date): largest filed, then larger Revenues (nulls last)."""
    w = Window.partitionBy(entity, "date").orderBy(
        F.col("filed").desc_nulls_last(), F.col("Revenues").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in fin.columns if c not in (entity, "date", "filed", "Revenues")]
    )
    return fin.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def first_reported(inc: DataFrame, keys=("cik", "fy", "fp"), measures: list[str] = INCOME_MEASURES) -> DataFrame:
    """Per company period, each measure's first reported non-null value.

    The order is (filed, adsh, value); ``min_by`` over a struct of that order
    picks each measure's earliest non-null report in one aggregation, so
    columns can come from different filings.
    """
    aggs = []
    for m in measures:
        order = F.when(F.col(m).isNotNull(), F.struct(F.col("filed"), F.col("adsh"), F.col(m)))
        aggs.append(F.min_by(F.col(m), order).alias(m))
    return inc.groupBy(*keys).agg(*aggs)


def canonical_names(sub: DataFrame) -> DataFrame:
    """One name per company: the name on its latest filing, and the count of distinct names."""
    # Struct ordering puts a null ``filed`` first, so such rows lose to any dated filing.
    latest = F.struct(F.col("filed"), F.col("adsh"))
    return sub.groupBy("cik").agg(
        F.max_by("name", latest).alias("name"),
        F.count_distinct("name").alias("names"),
    )
