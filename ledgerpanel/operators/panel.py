"""The company-by-quarter modelling panel and the serving table derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerpanel.functions.scalars import normalize_ticker, quarter_of_year
from ledgerpanel.operators.financials import FINANCIAL_COLUMNS
from ledgerpanel.operators.market import complete_years, min_history
from ledgerpanel.schemas import (
    BALANCE_MEASURES,
    CASHFLOW_MEASURES,
    GROWTH_COLUMNS,
    INCOME_MEASURES,
    MACRO_COLUMNS,
)

CAP_COLUMNS = ["ticker", "market_cap", *GROWTH_COLUMNS, "small_cap", "micro_cap"]
PANEL_COLUMNS = FINANCIAL_COLUMNS + MACRO_COLUMNS + CAP_COLUMNS
PRICE_COLUMNS = ["avg_close", "volume_total", "volatility"]

SERVING_COLUMNS = (
    ["name", "TICKER", "date", "quarter", "afs", "sic_2d", "qtr"]
    + BALANCE_MEASURES
    + INCOME_MEASURES
    + CASHFLOW_MEASURES
    + MACRO_COLUMNS
    + ["market_cap", "small_cap", "micro_cap"]
)


def attach_macro(fin: DataFrame, macro: DataFrame) -> DataFrame:
    """Left join on the exact month-end date.

    The macro table has one row per month, a size fixed by the calendar, so
    it is broadcast and the (large) financials side never shuffles here.
    """
    return fin.join(F.broadcast(macro.select("date", *MACRO_COLUMNS)), "date", "left")


def build_panel(fin: DataFrame, macro: DataFrame, caps: DataFrame, prices: DataFrame | None = None,
                open_quarters: tuple[str, ...] = ()) -> DataFrame:
    """Financials with month-end macro values and quarterly caps, on complete histories.

    With ``prices`` (quarterly price features per ticker) only quarters that
    have them count, and the panel gains their three columns. Rows of
    ``open_quarters`` also stay when their year is not complete.
    """
    columns = PANEL_COLUMNS
    if prices is not None:
        caps = caps.join(prices.select("ticker", "quarter", *PRICE_COLUMNS), ["ticker", "quarter"], "inner")
        columns = PANEL_COLUMNS + PRICE_COLUMNS
    # The completeness windows are keyed by (cik, year) and cik; partitioning the joined
    # rows by cik once serves both.
    joined = attach_macro(fin, macro).join(
        caps.select("cik", "quarter", *[c for c in columns if c in CAP_COLUMNS + PRICE_COLUMNS]), ["cik", "quarter"], "inner"
    ).repartition("cik")
    kept = min_history(complete_years(joined, "cik", "year", 4, F.col("quarter").isin(*open_quarters)), "cik", 12)
    return kept.select(*columns).distinct()


def serving_table(panel: DataFrame) -> DataFrame:
    """The 52-column scoring table: ticker, text date, quarter-of-year and the model inputs."""
    return panel.select(
        "name",
        F.col("ticker").alias("TICKER"),
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        "quarter",
        "afs",
        "sic_2d",
        quarter_of_year("quarter").alias("qtr"),
        *[F.col(c).cast("double") for c in BALANCE_MEASURES + INCOME_MEASURES + CASHFLOW_MEASURES + MACRO_COLUMNS],
        F.col("market_cap").cast("double"),
        F.col("small_cap").cast("int"),
        F.col("micro_cap").cast("int"),
    )


def cross_section_mean(panel: DataFrame, cols=("Revenues", "GrossProfit", "ProfitLoss", "NetIncomeLoss")) -> DataFrame:
    """Per reporting date: number of panel rows and the mean of each measure."""
    return panel.groupBy("date").agg(F.count(F.lit(1)).alias("companies"), *[F.avg(c).alias(c) for c in cols])


def latest_snapshot(panel: DataFrame) -> DataFrame:
    """Newest figures per ticker, all tickers in one aggregation.

    ``max_by`` over a struct ordered by (date, filed, Revenues) keeps one
    row per ticker without a sort of the whole panel.
    """
    nulls_low = F.when(F.col("Revenues").isNull(), F.lit(0)).otherwise(F.lit(1))
    order = F.struct(F.col("date"), F.col("filed"), nulls_low, F.col("Revenues"))
    row = F.struct(
        "name", "date", "market_cap", "Revenues", "GrossProfit",
        F.col("ProfitLoss").alias("net_income"), F.col("NetCashOperating").alias("operating_cash_flow"),
    )
    return panel.groupBy("ticker").agg(F.max_by(row, order).alias("r")).select("ticker", "r.*")


def entity_history(panel: DataFrame, requests: DataFrame) -> DataFrame:
    """Panel rows of the tickers named in the requests (upper-cased and trimmed)."""
    tickers = requests.select(normalize_ticker("ticker").alias("ticker")).distinct()
    return panel.join(tickers, "ticker", "left_semi").select(
        "ticker", "date", "quarter", "filed", "market_cap", "Revenues", "NetIncomeLoss"
    )

