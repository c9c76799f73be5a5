"""Jobs over daily price bars and landed vendor payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpanel.operators import prices as ops
from ledgerpanel.plans.common import held, output_path, tables
from ledgerpanel.sources import files, sinks, vendor
from ledgerpanel.streaming.caps import daily_caps, start_cap_stream


def read_price_history(spark: SparkSession, data_dir: str, start: str = "2020-01-01", end: str = "2024-06-30") -> DataFrame:
    """Daily bars of all tickers in naive UTC within [start, end]."""
    return ops.price_history(tables(spark, data_dir).price_bars, start, end)


def ingest_price_files(spark: SparkSession, folder: str, suffix: str = "csv") -> DataFrame:
    """Load a folder of per-ticker daily price files whose headers differ.

    The bars are written as the table ``price_files/bars``, and
    ``price_files/skipped`` lists each file without a date or close with the
    column that it lacks. Returns the bars.
    """
    with held(files.price_file_headers(spark, folder, suffix)) as headers:
        sinks.write_table(files.skipped_price_files(spark, folder, suffix, headers), output_path(spark, folder, "price_files/skipped"), "overwrite")
        bars = files.read_price_files(spark, folder, suffix, headers).select(
            "ticker", F.substring("bar_time", 1, 10).try_cast("date").alias("day"), "close", "volume")
        return sinks.write_and_read(bars, output_path(spark, folder, "price_files/bars"))


def _monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = ops.normalized_bars(tables(spark, data_dir).price_bars)
    return ops.monthly_price_stats(raw.distinct(), raw)


def price_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price statistics per ticker, written to a folder and read back."""
    return sinks.write_and_read(_monthly_stats(spark, data_dir), output_path(spark, data_dir, "price_monthly"))


def price_quarterly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly price features from the monthly statistics."""
    return ops.quarterly_rollup(_monthly_stats(spark, data_dir))


def read_company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cap, shares and activity flag per profile payload; invalid JSON is quarantined."""
    payloads = tables(spark, data_dir).vendor_payloads
    bad = vendor.invalid_json(payloads)
    sinks.write_table(bad, output_path(spark, data_dir, "quarantine/vendor_payloads"), mode="overwrite")
    return vendor.company_profiles(payloads).select(
        "payload_id", "ticker", "market_cap", "shares_outstanding", "active", "fetched_at"
    )


def read_cap_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily market-cap history rows from payloads of either shape."""
    return vendor.cap_history(tables(spark, data_dir).vendor_payloads).select("payload_id", "ticker", "date", "market_cap")


def stream_cap_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current daily market caps, kept by a stream that takes in payload files landed since its last run."""
    root = output_path(spark, data_dir, "stream/caps")
    start_cap_stream(spark, f"{data_dir.rstrip('/')}/vendor_payloads*.parquet", root).awaitTermination()
    return daily_caps(spark, root)


def _shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.current_shares(vendor.company_profiles(tables(spark, data_dir).vendor_payloads))


def monthly_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean and month-end cap per ticker at the current share count."""
    rows = ops.price_rows(tables(spark, data_dir).price_bars)
    return ops.monthly_market_cap(rows, _shares(spark, data_dir))


def monthly_cap_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean cap from the vendor history, with null rows for empty months."""
    return ops.monthly_cap_dense(vendor.cap_history(tables(spark, data_dir).vendor_payloads))


def quarter_end_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close × shares on each quarter end from 2014 to mid-2024, or the reason it is missing."""
    rows = ops.price_rows(tables(spark, data_dir).price_bars)
    return ops.quarter_end_caps(rows, _shares(spark, data_dir))


def densify_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's bars on every calendar day between its first and last bar."""
    return ops.densify_daily(ops.price_rows(tables(spark, data_dir).price_bars))


def coverage_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap-sheet tickers with and without price data."""
    t = tables(spark, data_dir)
    return ops.coverage_split(t.cap_sheet.select("ticker"), t.price_bars)


def widen_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily closes of all tickers side by side, one column per ticker.

    Only the column names reach the driver: one per listed ticker.
    """
    t = tables(spark, data_dir)
    rows = ops.price_rows(t.price_bars)
    tickers = sorted(r["ticker"] for r in rows.where("ticker IS NOT NULL").select("ticker").distinct().collect())
    return ops.widen_by_ticker(rows, tickers)


# ---- SQL statements of the same results, for checking the jobs against DuckDB ----------------

PRICE_ROWS_SQL = """
SELECT DISTINCT ticker, ts, CAST(ts AS DATE) AS day, close, volume FROM (
    SELECT upper(trim(ticker)) AS ticker, timezone('UTC', try_strptime(bar_time, '%Y-%m-%d %H:%M:%S%z')) AS ts,
           close, volume
    FROM price_bars
) WHERE ts IS NOT NULL
"""

READ_PRICE_HISTORY_SQL = """
SELECT ticker, ts, CAST(ts AS DATE) AS day, close, volume FROM (
    SELECT upper(trim(ticker)) AS ticker, timezone('UTC', try_strptime(bar_time, '%Y-%m-%d %H:%M:%S%z')) AS ts,
           close, volume
    FROM price_bars
) WHERE ts IS NOT NULL AND CAST(ts AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2024-06-30'
"""

PRICE_MONTHLY_STATS_SQL = f"""
WITH rows AS ({PRICE_ROWS_SQL}),
f AS (
    SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY day, ts, close NULLS FIRST, volume
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cf
    FROM rows
), r AS (
    SELECT *, ln(cf / lag(cf) OVER (PARTITION BY ticker ORDER BY day, ts, close NULLS FIRST, volume)) AS ret FROM f
)
SELECT ticker, strftime(day, '%Y-%m') AS month, avg(close) AS monthly_avg_close,
       CAST(sum(volume) AS BIGINT) AS monthly_volume_total, avg(volume) AS monthly_volume_avg,
       CASE WHEN count(ret) >= 2 THEN stddev_samp(ret) * sqrt(count(ret)) ELSE 0 END AS monthly_volatility
FROM r GROUP BY ticker, strftime(day, '%Y-%m')
"""

PRICE_QUARTERLY_ROLLUP_SQL = f"""
WITH m AS ({PRICE_MONTHLY_STATS_SQL})
SELECT ticker, substr(month, 1, 4) || '-Q' || CAST((CAST(substr(month, 6, 2) AS INTEGER) + 2) // 3 AS VARCHAR) AS quarter,
       avg(monthly_avg_close) AS avg_close, avg(monthly_volume_total) AS volume_total, avg(monthly_volatility) AS volatility
FROM m GROUP BY 1, 2
"""

PROFILES_SQL = """
SELECT p.payload_id, e.value ->> 'symbol' AS ticker, TRY_CAST(e.value ->> 'marketCap' AS DOUBLE) AS market_cap,
       CAST(TRY_CAST(e.value ->> 'sharesOutstanding' AS DOUBLE) AS BIGINT) AS shares_outstanding,
       TRY_CAST(e.value ->> 'isActivelyTrading' AS BOOLEAN) AS active, p.fetched_at
FROM vendor_payloads p, json_each(p.body) e
WHERE p.endpoint = 'profile' AND p.status = 200 AND p.body IS NOT NULL AND json_valid(p.body)
  AND json_type(p.body) = 'ARRAY'
  AND (TRY_CAST(e.value ->> 'marketCap' AS DOUBLE) IS NOT NULL OR TRY_CAST(e.value ->> 'sharesOutstanding' AS DOUBLE) IS NOT NULL)
"""

READ_COMPANY_PROFILES_SQL = PROFILES_SQL

READ_CAP_HISTORY_SQL = """
WITH ok AS (
    SELECT payload_id, ticker, fetched_at,
           CASE WHEN json_type(body) = 'ARRAY' THEN body
                WHEN json_type(body) = 'OBJECT' THEN json_extract(body, '$.historical') END AS arr
    FROM vendor_payloads
    WHERE endpoint = 'historical-market-capitalization' AND status = 200 AND body IS NOT NULL AND json_valid(body)
)
SELECT payload_id, ticker, TRY_CAST(e.value ->> 'date' AS DATE) AS date, TRY_CAST(e.value ->> 'marketCap' AS DOUBLE) AS market_cap
FROM ok, json_each(ok.arr) e
WHERE ok.arr IS NOT NULL AND json_type(ok.arr) = 'ARRAY'
"""

DAILY_CAPS_SQL = f"""
WITH h AS ({READ_CAP_HISTORY_SQL})
SELECT upper(trim(h.ticker)) AS ticker, h.date, h.market_cap, p.fetched_at
FROM h JOIN vendor_payloads p USING (payload_id)
WHERE h.date IS NOT NULL AND h.market_cap IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY upper(trim(h.ticker)), h.date
                           ORDER BY p.fetched_at DESC, payload_id DESC, h.market_cap DESC) = 1
"""

SHARES_SQL = f"""
SELECT ticker, shares_outstanding FROM (
    SELECT upper(trim(ticker)) AS ticker, shares_outstanding,
           row_number() OVER (PARTITION BY upper(trim(ticker)) ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM ({PROFILES_SQL}) WHERE shares_outstanding IS NOT NULL
) WHERE rn = 1
"""

MONTHLY_MARKET_CAP_SQL = f"""
WITH rows AS ({PRICE_ROWS_SQL}), s AS ({SHARES_SQL}),
c AS (SELECT r.*, s.shares_outstanding, r.close * s.shares_outstanding / 1000000.0 AS cap FROM rows r JOIN s USING (ticker))
SELECT ticker, last_day(day) AS month_end, avg(cap) AS monthly_avg_market_cap,
       arg_max(cap, struct_pack(d := day, t := ts, c := close, v := volume)) FILTER (WHERE cap IS NOT NULL) AS month_end_market_cap,
       any_value(shares_outstanding) AS shares_outstanding
FROM c GROUP BY ticker, last_day(day)
"""

MONTHLY_CAP_DENSE_SQL = f"""
WITH h AS (SELECT h.*, p.fetched_at FROM ({READ_CAP_HISTORY_SQL}) h JOIN vendor_payloads p USING (payload_id)),
latest AS (SELECT ticker, arg_max(payload_id, struct_pack(f := fetched_at, p := payload_id)) AS payload_id FROM h GROUP BY ticker),
rows AS (SELECT h.* FROM h JOIN latest USING (ticker, payload_id) WHERE h.date IS NOT NULL),
m AS (SELECT ticker, last_day(date) AS month_end, round_even(avg(market_cap), 2) AS avg_market_cap FROM rows GROUP BY 1, 2),
span AS (SELECT ticker, min(month_end) AS lo, max(month_end) AS hi FROM m GROUP BY 1),
cal AS (
    SELECT ticker, last_day(CAST(d AS DATE)) AS month_end
    FROM span, range(date_trunc('month', lo), date_trunc('month', hi) + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(d)
)
SELECT cal.ticker, cal.month_end, m.avg_market_cap FROM cal LEFT JOIN m USING (ticker, month_end)
"""

QUARTER_END_CAPS_SQL = f"""
WITH rows AS ({PRICE_ROWS_SQL}), s AS ({SHARES_SQL}),
qe AS (
    SELECT last_day(CAST(d AS DATE)) AS quarter_end
    FROM range(DATE '2014-03-01', DATE '2024-06-02', INTERVAL 3 MONTH) t(d)
), grid AS (SELECT s.ticker, s.shares_outstanding, qe.quarter_end FROM s, qe),
agg AS (
    SELECT g.ticker, g.quarter_end, count(r.day) AS near_bars,
           max(CASE WHEN r.day = g.quarter_end THEN 1 ELSE 0 END) AS has_day,
           arg_max(r.close, struct_pack(n := r.close IS NOT NULL, v := r.volume, c := r.close)) FILTER (WHERE r.day = g.quarter_end) AS close_on_day
    FROM grid g LEFT JOIN rows r ON r.ticker = g.ticker AND abs(date_diff('day', r.day, g.quarter_end)) <= 5
    GROUP BY 1, 2
), j AS (
    SELECT g.ticker, g.quarter_end, g.shares_outstanding, a.near_bars, a.has_day, a.close_on_day,
           CASE WHEN a.near_bars = 0 THEN 'no_prices' WHEN a.has_day <> 1 THEN 'no_bar_on_date'
                WHEN a.close_on_day IS NULL THEN 'missing_close' END AS reason
    FROM grid g JOIN agg a USING (ticker, quarter_end)
)
SELECT ticker, quarter_end, CASE WHEN reason IS NULL THEN close_on_day * shares_outstanding / 1000000.0 END AS market_cap,
       shares_outstanding, reason
FROM j
"""

DENSIFY_DAILY_PRICES_SQL = f"""
WITH rows AS ({PRICE_ROWS_SQL}),
d AS (
    SELECT ticker, day, b.close AS close, b.volume AS volume FROM (
        SELECT ticker, day, arg_max(struct_pack(close := close, volume := volume),
                                    struct_pack(v := volume, n := close IS NOT NULL, c := close)) AS b
        FROM rows GROUP BY ticker, day
    )
), span AS (SELECT ticker, min(day) AS lo, max(day) AS hi FROM d GROUP BY ticker),
cal AS (SELECT ticker, CAST(x AS DATE) AS day FROM span, range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY) t(x))
SELECT cal.ticker, cal.day, d.close, d.volume FROM cal LEFT JOIN d USING (ticker, day)
"""

COVERAGE_SPLIT_SQL = """
WITH u AS (SELECT DISTINCT upper(trim(ticker)) AS ticker FROM cap_sheet WHERE ticker IS NOT NULL),
d AS (
    SELECT upper(trim(ticker)) AS ticker, max(CASE WHEN close IS NOT NULL AND volume IS NOT NULL THEN 1 ELSE 0 END) AS full
    FROM price_bars GROUP BY 1
)
SELECT u.ticker, d.full IS NOT NULL AS available, coalesce(d.full = 1, false) AS complete FROM u LEFT JOIN d USING (ticker)
"""
