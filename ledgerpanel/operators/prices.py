"""Daily price bars and vendor market caps rolled up to months and quarters.

Windows here are partitioned by (ticker, month) rather than by ticker
alone: one ticker's whole history never has to sit in one task. Values
that cross a month boundary (the previous close) come from a small
per-(ticker, month) table that is joined back.
"""

from __future__ import annotations

from datetime import date, timedelta
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerpanel.functions.scalars import month_label, normalize_ticker, parse_offset_timestamp, quarter_end, quarter_label

BAR_ORDER = ["day", "ts", "close", "volume"]


def normalized_bars(bars: DataFrame) -> DataFrame:
    """Bars with normalized ticker, UTC timestamp and UTC day; unparsable times dropped; repeats kept."""
    ts = parse_offset_timestamp("bar_time")
    rows = bars.select(
        normalize_ticker("ticker").alias("ticker"), ts.alias("ts"), F.col("close"), F.col("volume")
    ).where(F.col("ts").isNotNull())
    return rows.withColumn("day", F.to_date("ts"))


def price_rows(bars: DataFrame) -> DataFrame:
    """Normalized bars with identical rows once."""
    return normalized_bars(bars).distinct()


def price_history(bars: DataFrame, start: str = "2020-01-01", end: str = "2024-06-30") -> DataFrame:
    """Every bar whose UTC date lies in [start, end], repeats kept, in naive UTC.

    A range of the time's text, a day wider on both sides, reaches the file
    scan; the exact range then applies to the parsed time.
    """
    first, last = (str(date.fromisoformat(d) + timedelta(days=n)) for d, n in ((start, -1), (end, 2)))
    bars = bars.where(F.col("bar_time").between(first, last))
    ts = parse_offset_timestamp("bar_time")
    rows = bars.select(normalize_ticker("ticker").alias("ticker"), ts.alias("ts"), "close", "volume")
    rows = rows.where(F.col("ts").isNotNull()).withColumn("day", F.to_date("ts"))
    rows = rows.where(F.col("day").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
    return rows.select("ticker", "ts", "day", "close", "volume")


def with_log_returns(rows: DataFrame, raw: DataFrame | None = None) -> DataFrame:
    """Add ``ret`` = ln(close / previous close) per ticker in day order.

    A null close is first replaced by the ticker's latest earlier non-null
    close; the first row has no return. Each (ticker, month) window receives
    the last non-null close of all earlier months as ``carry_in``; that
    month table comes from one aggregation over ``raw`` (the bars before
    de-duplication, which leaves a month's last close unchanged), so the
    bars are de-duplicated only once.
    """
    rows = rows.withColumn("month", F.trunc("day", "month"))
    src = (raw if raw is not None else rows).withColumn("month", F.trunc("day", "month"))
    last = F.when(F.col("close").isNotNull(), F.struct(*[F.col(c) for c in BAR_ORDER]))
    months = src.groupBy("ticker", "month").agg(F.max_by("close", last).alias("month_last_close"))
    w_months = Window.partitionBy("ticker").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carry = months.select("ticker", "month", F.last("month_last_close", ignorenulls=True).over(w_months).alias("carry_in"))
    rows = rows.join(carry, ["ticker", "month"], "left")
    w = Window.partitionBy("ticker", "month").orderBy(*BAR_ORDER)
    filled = F.coalesce(F.last("close", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)), F.col("carry_in"))
    rows = rows.withColumn("close_filled", filled)
    prev = F.coalesce(F.lag("close_filled").over(w), F.when(F.row_number().over(w) == 1, F.col("carry_in")))
    return rows.withColumn("ret", F.ln(F.try_divide(F.col("close_filled"), prev)))


def monthly_price_stats(rows: DataFrame, raw: DataFrame | None = None, scale: str = "days") -> DataFrame:
    """Per ticker and month: mean close, total and mean volume, scaled volatility of log returns.

    Volatility is the sample deviation of the month's returns times the
    square root of their count (``scale='days'``) or of the ticker's number
    of months (``scale='months'``); 0 with fewer than two returns. One
    aggregation computes all four measures.
    """
    if scale not in ("days", "months"):
        raise ValueError(f"scale must be 'days' or 'months', not {scale!r}")
    r = with_log_returns(rows, raw)
    n = F.count("ret")
    out = r.groupBy("ticker", month_label("day").alias("month")).agg(
        F.avg("close").alias("monthly_avg_close"),
        F.sum("volume").cast("bigint").alias("monthly_volume_total"),
        F.avg("volume").alias("monthly_volume_avg"),
        F.stddev_samp("ret").alias("_sd"),
        n.alias("_n"),
    )
    factor = F.col("_n") if scale == "days" else F.count(F.lit(1)).over(Window.partitionBy("ticker"))
    vol = F.when(F.col("_n") >= 2, F.col("_sd") * F.sqrt(factor)).otherwise(F.lit(0.0))
    return out.withColumn("monthly_volatility", vol).drop("_sd", "_n")


def quarterly_rollup(monthly: DataFrame) -> DataFrame:
    """Unweighted means of the monthly close, volume total and volatility per ticker and quarter."""
    month_start = F.to_date(F.concat(F.col("month"), F.lit("-01")))
    return monthly.groupBy("ticker", quarter_label(month_start).alias("quarter")).agg(
        F.avg("monthly_avg_close").alias("avg_close"),
        F.avg("monthly_volume_total").alias("volume_total"),
        F.avg("monthly_volatility").alias("volatility"),
    )


def current_shares(profiles: DataFrame) -> DataFrame:
    """Per ticker (normalized), shares from the latest profile that reports them."""
    w = Window.partitionBy("ticker").orderBy(F.col("fetched_at").desc(), F.col("payload_id").desc())
    p = profiles.where(F.col("shares_outstanding").isNotNull()).withColumn("ticker", normalize_ticker("ticker"))
    return p.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select("ticker", "shares_outstanding")


def monthly_market_cap(rows: DataFrame, shares: DataFrame) -> DataFrame:
    """Monthly mean and month-end cap (USD millions), pricing all history at today's share count."""
    caps = rows.join(shares, "ticker", "inner").withColumn(
        "cap", F.col("close") * F.col("shares_outstanding") / F.lit(1e6)
    )
    last = F.when(F.col("cap").isNotNull(), F.struct(*[F.col(c) for c in BAR_ORDER]))
    return caps.groupBy("ticker", F.last_day("day").alias("month_end")).agg(
        F.avg("cap").alias("monthly_avg_market_cap"),
        F.max_by("cap", last).alias("month_end_market_cap"),
        F.first("shares_outstanding").alias("shares_outstanding"),
    )


def latest_payload_rows(history: DataFrame) -> DataFrame:
    """History rows of each ticker's latest fetched payload (ties: larger payload id)."""
    latest = history.groupBy("ticker").agg(F.max(F.struct("fetched_at", "payload_id")).alias("k")).select(
        "ticker", F.col("k.payload_id").alias("payload_id")
    )
    return history.join(latest, ["ticker", "payload_id"], "left_semi")


def monthly_cap_dense(history: DataFrame) -> DataFrame:
    """Monthly mean cap rounded half-to-even to 2 places, with a null row for every empty month."""
    rows = latest_payload_rows(history).where(F.col("date").isNotNull())
    monthly = rows.groupBy("ticker", F.last_day("date").alias("month_end")).agg(
        F.bround(F.avg("market_cap"), 2).alias("avg_market_cap")
    )
    span = monthly.groupBy("ticker").agg(F.min("month_end").alias("lo"), F.max("month_end").alias("hi"))
    months = span.select(
        "ticker",
        F.explode(F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("interval 1 month"))).alias("m"),
    ).select("ticker", F.last_day("m").alias("month_end"))
    return months.join(monthly, ["ticker", "month_end"], "left")


def quarter_end_caps(rows: DataFrame, shares: DataFrame, start: str = "2014-03-31", end: str = "2024-06-30", window_days: int = 5) -> DataFrame:
    """Per ticker and quarter end: close × shares on that exact day, else null with a reason.

    Each bar is mapped to the one quarter end within ``window_days`` of it
    (quarter ends are 90 days apart), so the bars meet the quarter grid in an
    equi-join. The grid is generated per ticker, linear in the tickers.
    """
    qe_near = quarter_end(F.date_sub("day", window_days))
    near = rows.withColumn("quarter_end", qe_near).where(
        F.datediff("quarter_end", "day").between(-window_days, window_days)
    )
    on_day = F.col("day") == F.col("quarter_end")
    pick = F.when(on_day, F.struct(F.col("close").isNotNull(), F.col("volume"), F.col("close")))
    agg = near.groupBy("ticker", "quarter_end").agg(
        F.count(F.lit(1)).alias("near_bars"),
        F.max(on_day.cast("int")).alias("has_day"),
        F.max_by("close", pick).alias("close_on_day"),
    )
    quarter_ends = F.filter(
        F.transform(
            F.sequence(F.lit(0), F.ceil(F.months_between(F.to_date(F.lit(end)), F.to_date(F.lit(start))) / 3).cast("int")),
            lambda i: F.last_day(F.add_months(F.to_date(F.lit(start)), i * 3)),
        ),
        lambda d: d <= F.to_date(F.lit(end)),
    )
    grid = shares.select("ticker", "shares_outstanding", F.explode(quarter_ends).alias("quarter_end"))
    j = grid.join(agg, ["ticker", "quarter_end"], "left")
    reason = (
        F.when(F.coalesce(F.col("near_bars"), F.lit(0)) == 0, F.lit("no_prices"))
        .when(F.col("has_day") != 1, F.lit("no_bar_on_date"))
        .when(F.col("close_on_day").isNull(), F.lit("missing_close"))
    )
    return j.select(
        "ticker",
        "quarter_end",
        F.when(reason.isNull(), F.col("close_on_day") * F.col("shares_outstanding") / F.lit(1e6)).alias("market_cap"),
        "shares_outstanding",
        reason.alias("reason"),
    )


def one_bar_per_day(rows: DataFrame) -> DataFrame:
    """One bar per (ticker, day): the larger volume, then the larger close."""
    # A present close outranks a missing one at equal volume.
    best = F.max_by(F.struct("close", "volume"), F.struct(F.col("volume"), F.col("close").isNotNull(), F.col("close")))
    return rows.groupBy("ticker", "day").agg(best.alias("b")).select("ticker", "day", "b.close", "b.volume")


def densify_daily(rows: DataFrame) -> DataFrame:
    """Every calendar day between each ticker's first and last bar; gaps stay null."""
    daily = one_bar_per_day(rows)
    span = daily.groupBy("ticker").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select("ticker", F.explode(F.sequence("lo", "hi")).alias("day"))
    return days.join(daily, ["ticker", "day"], "left").select("ticker", "day", "close", "volume")


def coverage_split(universe: DataFrame, bars: DataFrame) -> DataFrame:
    """Universe tickers with and without price data, by upper-cased, trimmed membership."""
    tickers = universe.select(normalize_ticker("ticker").alias("ticker")).where(F.col("ticker").isNotNull()).distinct()
    data = bars.groupBy(normalize_ticker("ticker").alias("ticker")).agg(
        F.max((F.col("close").isNotNull() & F.col("volume").isNotNull()).cast("int")).alias("full")
    )
    j = tickers.join(data, "ticker", "left")
    return j.select(
        "ticker",
        F.col("full").isNotNull().alias("available"),
        F.coalesce(F.col("full") == 1, F.lit(False)).alias("complete"),
    )


#: Values of the wide table that one task puts together (32 MB).
WIDE_VALUES = 4_000_000


def widen_by_ticker(rows: DataFrame, tickers: list[str]) -> DataFrame:
    """Closes of the listed tickers side by side on day, one column per ticker.

    The days are dealt to so many tasks that the wide rows of each stay small.
    """
    listed = rows.where(F.col("ticker").isin(tickers))
    days = listed.agg(F.count_distinct("day")).first()[0]
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, ceil(days * len(tickers) / WIDE_VALUES))
    return one_bar_per_day(listed).repartition(tasks, "day").groupBy("day").pivot("ticker", tickers).agg(F.first("close"))
