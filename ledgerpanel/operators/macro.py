"""Macro series: first vintage per observation, month-end alignment, fills and roll-ups.

The macro table has one row per month, so after the per-series
de-duplication everything here is bounded by the calendar (a few hundred
rows); broadcasting it into company-level joins is safe at any data size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerpanel.functions.scalars import parse_month, quarter_end
from ledgerpanel.operators.cleaning import first_per_key
from ledgerpanel.schemas import MACRO_COLUMNS

# Landed series id -> indicator column.
SERIES_MAP = {
    "GDP_MONTHLY_IDX": "GDP",
    "POLICY_RATE": "interest_rate",
    "UNEMP_RATE": "unemployment_rate",
    "MEDIAN_CPI_YOY": "median_cpi",
}


def first_vintage(obs: DataFrame, series_map: dict[str, str] = SERIES_MAP) -> DataFrame:
    """One kept observation per (series, obs_date): the earliest ``realtime_start``.

    Ties go to the smaller numeric value. ``value`` '.' or other text that is
    not a number becomes null. Output: (indicator, date, value) with ``date``
    rolled to its month end.
    """
    mapping = F.create_map(*[x for k, v in series_map.items() for x in (F.lit(k), F.lit(v))])
    parsed = (
        obs.where(F.col("series_id").isin(list(series_map)))
        .withColumn("num", F.expr("try_cast(value as double)"))
        .withColumn("indicator", mapping[F.col("series_id")])
    )
    kept = first_per_key(parsed, ["series_id", "obs_date"], [F.col("realtime_start").asc_nulls_last(), F.col("num").asc_nulls_last()])
    return kept.select(
        "indicator",
        parse_month("obs_date").alias("date"),
        F.col("obs_date"),
        F.col("num").alias("value"),
    )


def align_series(kept: DataFrame, indicators: list[str] = MACRO_COLUMNS) -> DataFrame:
    """One row per month end with any kept observation, one column per indicator."""
    return (
        kept.groupBy("date")
        .pivot("indicator", indicators)
        .agg(F.max_by("value", "obs_date"))
        .select("date", *indicators)
    )


def forward_fill(df: DataFrame, cols: list[str], order: str = "date", by: tuple[str, ...] = ()) -> DataFrame:
    """Carry the last present value forward in ``order``; leading nulls stay null.

    Without ``by`` the window has one partition; use that only on data
    already reduced to one row per date.
    """
    w = Window.orderBy(order) if not by else Window.partitionBy(*by).orderBy(order)
    w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})


def build_macro(obs: DataFrame, first_year: int = 2010) -> DataFrame:
    """Month-end macro indicators from 2010, aligned across series and forward-filled."""
    aligned = align_series(first_vintage(obs))
    aligned = aligned.where(F.col("date") >= F.make_date(F.lit(first_year), F.lit(1), F.lit(1)))
    return forward_fill(aligned, MACRO_COLUMNS)


def month_end_calendar(spark, start: str, end: str) -> DataFrame:
    """Every month end from ``start`` to ``end`` inclusive (dates as 'yyyy-MM-dd')."""
    return spark.range(1).select(
        F.explode(
            F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr("interval 1 month"))
        ).alias("d")
    ).select(F.last_day("d").alias("date")).distinct()


def calendar(spark, start: str, end: str, freq: str = "day") -> DataFrame:
    """Day, month-end or quarter-end dates between ``start`` and ``end``, inclusive."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("date")
    )
    if freq == "day":
        return days
    if freq == "month":
        return days.where(F.col("date") == F.last_day("date"))
    if freq == "quarter":
        return days.where(F.col("date") == quarter_end("date"))
    raise ValueError(f"unknown frequency {freq!r}")


def align_to_calendar(spark, obs: DataFrame, start: str = "2010-01-31", end: str = "2024-09-30") -> DataFrame:
    """Each series on a month-end calendar, one column per series, without filling."""
    cal = month_end_calendar(spark, start, end)
    aligned = align_series(first_vintage(obs))
    return cal.join(F.broadcast(aligned), "date", "left").select("date", *MACRO_COLUMNS)


def alignment_report(aligned: DataFrame, cols: list[str] = MACRO_COLUMNS) -> DataFrame:
    """Per indicator, its missing months and how many a forward fill closes: those after its first value."""
    rows = []
    for name in cols:
        first = aligned.select(F.min(F.when(F.col(name).isNotNull(), F.col("date")))).scalar()
        missing = F.col(name).isNull()
        rows.append(aligned.agg(
            F.lit(name).alias("indicator"),
            F.count(F.lit(1)).alias("months"),
            F.count_if(missing).alias("missing"),
            F.count_if(missing & (F.col("date") > first)).alias("filled"),
        ))
    return reduce(DataFrame.unionByName, rows).withColumn("unfilled", F.col("missing") - F.col("filled"))


def quarterly_means(macro: DataFrame) -> DataFrame:
    """Quarter-end-labelled mean of each indicator."""
    return macro.groupBy(quarter_end("date").alias("quarter_end")).agg(
        *[F.avg(c).alias(c) for c in MACRO_COLUMNS]
    )


def correlation_matrix(df: DataFrame, cols: list[str] = MACRO_COLUMNS) -> DataFrame:
    """Pairwise Pearson correlation over rows where both columns are present.

    One aggregation computes every pair; zero variance or fewer than two
    rows gives null.
    """
    aggs = []
    for a in cols:
        for b in cols:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            x = F.when(both, F.col(a))
            y = F.when(both, F.col(b))
            spread = F.stddev_pop(x) * F.stddev_pop(y)
            aggs.append(F.when(spread > 0, F.try_divide(F.covar_pop(x, y), spread)).alias(f"{a}|{b}"))
    wide = df.agg(*aggs)
    pairs = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"`{a}|{b}`").alias("corr")) for a in cols for b in cols]
    out = wide.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")
    out = out.withColumn("corr", F.when(F.isnan("corr"), None).otherwise(F.col("corr")))
    # A defined self-correlation is exactly 1; avoid rounding noise on the diagonal.
    return out.withColumn("corr", F.when((F.col("a") == F.col("b")) & F.col("corr").isNotNull(), 1.0).otherwise(F.col("corr")))
