"""Market capitalizations: the wide cap sheet to long quarterly rows with growth and size flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerpanel.functions.scalars import normalize_ticker, quarter_label
from ledgerpanel.sources.tables import cap_quarter_columns

# Growth horizons in rows: name prefix -> lag.
GROWTH_LAGS = {"mc_qtr": 1, "mc_yr": 4, "mc_2yr": 8}

SMALL_CAP_MAX = 2000.0  # USD millions, inclusive
MICRO_CAP_BELOW = 300.0  # USD millions, exclusive


def melt_caps(wide: DataFrame, ids: tuple[str, ...] = ("cik", "ticker")) -> DataFrame:
    """Date columns of the wide sheet to (cik, ticker, date, market_cap) rows, dropping null caps."""
    quarters = cap_quarter_columns(wide.columns)
    long = wide.unpivot(list(ids), quarters, "cap_column", "market_cap")
    return (
        long.where(F.col("market_cap").isNotNull())
        .select(
            *ids,
            F.to_date(F.substring(F.col("cap_column"), 5, 10), "yyyy_MM_dd").alias("date"),
            F.col("market_cap").cast("double").alias("market_cap"),
        )
    )


def trailing_growth(
    caps: DataFrame,
    value: str = "market_cap",
    by: tuple[str, ...] = ("cik", "ticker"),
    order: tuple[str, ...] = ("date",),
    lags: dict[str, int] = GROWTH_LAGS,
) -> DataFrame:
    """Change and relative change over k rows back within each entity.

    Counts rows, not calendar quarters. A zero base gives a null relative
    change; no row k back gives nulls. All lags share one window, so Spark
    sorts each partition once.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    cols = []
    for name, k in lags.items():
        prev = F.lag(value, k).over(w)
        cols.append((F.col(value) - prev).alias(f"{name}_growth"))
        cols.append(F.try_divide(F.col(value) - prev, F.when(prev != 0, prev)).alias(f"{name}_growth_pct"))
    return caps.select("*", *cols)


def size_flags(df: DataFrame, cap: str = "market_cap") -> DataFrame:
    """small_cap: cap <= 2000; micro_cap: cap < 300 (USD millions), as 0/1 integers."""
    c = F.col(cap)
    return df.withColumns(
        {
            "small_cap": F.when(c <= SMALL_CAP_MAX, 1).otherwise(0).cast("int"),
            "micro_cap": F.when(c < MICRO_CAP_BELOW, 1).otherwise(0).cast("int"),
        }
    )


def build_market_caps(wide: DataFrame) -> DataFrame:
    """Long quarterly caps with trailing growth over 1, 4 and 8 rows, size flags and quarter."""
    # Every later window on caps is keyed by cik (with ticker or year), and one company's
    # history is bounded by the number of quarters: one hash partitioning by cik serves
    # all of them, so each window reuses it instead of shuffling again.
    caps = melt_caps(wide).repartition("cik")
    caps = trailing_growth(caps)
    caps = size_flags(caps)
    return caps.withColumn("quarter", quarter_label("date"))


def complete_years(df: DataFrame, entity: str = "cik", year: str = "year", n: int = 4, exempt: Column | None = None) -> DataFrame:
    """Keep entity-years with exactly ``n`` rows (rows, not distinct quarters), and rows for which ``exempt`` holds."""
    w = Window.partitionBy(entity, year)
    keep = F.col("_n") == n
    if exempt is not None:
        keep = keep | exempt
    return df.withColumn("_n", F.count(F.lit(1)).over(w)).where(keep).drop("_n")


def min_history(df: DataFrame, entity: str = "cik", n: int = 12) -> DataFrame:
    """Keep entities with at least ``n`` rows."""
    w = Window.partitionBy(entity)
    return df.withColumn("_n", F.count(F.lit(1)).over(w)).where(F.col("_n") >= n).drop("_n")


def forward_value(col: str, steps: int, by: tuple[str, ...], order: tuple[Column | str, ...]) -> Column:
    """The value ``steps`` rows later within the entity; null past the end."""
    return F.lead(col, steps).over(Window.partitionBy(*by).orderBy(*order))


def small_cap_winners(caps: DataFrame, horizon: int = 4, threshold: float = 0.5) -> DataFrame:
    """Small caps whose cap grows by more than ``threshold`` over the next ``horizon`` rows.

    Restricted to company-years with four quarters and companies with at
    least twelve such rows, so growth is measured on complete histories.
    """
    kept = caps.withColumn("year", F.year("date"))
    kept = min_history(complete_years(kept))
    growth_col = {1: "mc_qtr_growth_pct", 4: "mc_yr_growth_pct", 8: "mc_2yr_growth_pct"}[horizon]
    labelled = kept.withColumn(
        "forward_growth", forward_value(growth_col, horizon, ("cik", "ticker"), ("date",))
    )
    return labelled.where(
        F.col("forward_growth").isNotNull()
        & (F.col("small_cap") == 1)
        & (F.col("forward_growth") > threshold)
    ).select("cik", "ticker", "quarter", "market_cap", "forward_growth")


def active_caps(caps: DataFrame, profiles: DataFrame) -> DataFrame:
    """Cap rows whose ticker the vendor's latest profile marks as actively trading.

    The active set is one row per ticker, so it is joined as a semi join
    that Spark may broadcast when its measured size allows.
    """
    w = Window.partitionBy("_t").orderBy(F.col("fetched_at").desc(), F.col("payload_id").desc())
    latest = (
        profiles.withColumn("_t", normalize_ticker("ticker"))
        .withColumn("_rn", F.row_number().over(w))
        .where((F.col("_rn") == 1) & (F.col("active") == F.lit(True)))
        .select("_t")
    )
    return (
        caps.withColumn("_t", normalize_ticker("ticker"))
        .join(latest, "_t", "left_semi")
        .select("cik", "ticker", "date", "market_cap")
    )
