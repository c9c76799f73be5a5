"""Jobs that build the company-by-quarter panel and the tables derived from it."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from ledgerpanel.operators import financials as fin_ops
from ledgerpanel.operators import macro as macro_ops
from ledgerpanel.operators import market as market_ops
from ledgerpanel.operators import panel as panel_ops
from ledgerpanel.plans.common import input_version, output_path, tables
from ledgerpanel.plans.prices import PRICE_QUARTERLY_ROLLUP_SQL, price_quarterly_rollup
from ledgerpanel.sources import sinks


_PANEL_LOCK = threading.Lock()


# ---- lazy frames reused by many jobs ---------------------------------------------------------

def market_caps_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_ops.build_market_caps(tables(spark, data_dir).cap_sheet)


def financials_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return fin_ops.build_financials(t.std_balance, t.std_income, t.std_cashflow, t.filing_sub)


def macro_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return macro_ops.build_macro(tables(spark, data_dir).macro_obs)


def panel_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_ops.build_panel(
        financials_frame(spark, data_dir), macro_frame(spark, data_dir), market_caps_frame(spark, data_dir)
    )


def panel_version(spark: SparkSession, data_dir: str) -> str:
    """Changes with the input files of the panel."""
    return input_version(spark, data_dir, ["std_balance", "std_income", "std_cashflow", "filing_sub", "cap_sheet", "macro_obs"])


def stored_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel as a written table: built once, then read by every job that reuses it.

    Reading the stored files cuts the lineage of the statement joins and
    windows, so model jobs that scan the panel many times do not recompute it.
    New input files, or files with new contents, lead to a new copy.
    """
    path = output_path(spark, data_dir, f"panel-{panel_version(spark, data_dir)}")
    # Jobs fit models in parallel threads; one lock keeps the panel written exactly once.
    with _PANEL_LOCK:
        try:
            return sinks.read_table(spark, path)
        except FileNotFoundError:
            return sinks.write_and_read(panel_frame(spark, data_dir), path)


# ---- jobs ------------------------------------------------------------------------------------

def build_market_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long quarterly market caps with trailing growth, size flags and quarter label."""
    return market_caps_frame(spark, data_dir)


def small_cap_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Small caps that grew more than 50% over the following year, on complete histories."""
    return market_ops.small_cap_winners(market_caps_frame(spark, data_dir), horizon=4, threshold=0.5)


def build_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filing-level financials table, written and read back."""
    return sinks.write_and_read(financials_frame(spark, data_dir), output_path(spark, data_dir, "financials"))


def build_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end macro indicators, written and read back."""
    return sinks.write_and_read(macro_frame(spark, data_dir), output_path(spark, data_dir, "macro"))


def build_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling panel, written and read back."""
    return sinks.write_and_read(panel_frame(spark, data_dir), output_path(spark, data_dir, "panel"))


def build_price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling panel with quarterly mean close, volume and volatility of each ticker, written and read back."""
    panel = panel_ops.build_panel(
        financials_frame(spark, data_dir), macro_frame(spark, data_dir), market_caps_frame(spark, data_dir),
        price_quarterly_rollup(spark, data_dir),
    )
    return sinks.write_and_read(panel, output_path(spark, data_dir, "price_panel"))


def build_serving_table(spark: SparkSession, data_dir: str, truncate: bool = True) -> DataFrame:
    """The 52-column scoring table; ``truncate`` chooses overwrite, otherwise append."""
    mode = "overwrite" if truncate else "append"
    serving = panel_ops.serving_table(stored_panel(spark, data_dir))
    return sinks.write_and_read(serving, output_path(spark, data_dir, "serving"), mode=mode)


def align_macro_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each macro series on the 2010-01 to 2024-09 month-end calendar, unfilled."""
    return macro_ops.align_to_calendar(spark, tables(spark, data_dir).macro_obs)


def monthly_macro_alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months each macro indicator misses on the calendar, and how many of them a forward fill closes."""
    return macro_ops.alignment_report(align_macro_calendar(spark, data_dir))


def macro_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter-end means of each macro indicator."""
    return macro_ops.quarterly_means(macro_frame(spark, data_dir))


def macro_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlation of the macro indicators."""
    return macro_ops.correlation_matrix(macro_frame(spark, data_dir))


def cross_section_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reporting date, the mean revenues, gross profit, profit and net income of the panel."""
    return panel_ops.cross_section_mean(stored_panel(spark, data_dir))


def latest_company_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest figures per ticker from the panel."""
    return panel_ops.latest_snapshot(stored_panel(spark, data_dir))


def entity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows of the tickers named in the score requests."""
    return panel_ops.entity_history(stored_panel(spark, data_dir), tables(spark, data_dir).score_requests)


def select_ytd_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-to-date rows of the standardized income statement."""
    return fin_ops.select_ytd(tables(spark, data_dir).std_income)


def decumulate_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly income values from year-to-date rows within each fiscal year."""
    inc = fin_ops.select_ytd(tables(spark, data_dir).std_income).distinct()
    out = fin_ops.decumulate(inc, fin_ops.INCOME_MEASURES)
    return out.select("adsh", "cik", "fy", "fp", "date", "filed", *fin_ops.INCOME_MEASURES)


def as_first_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company fiscal period, each income measure as first reported."""
    return fin_ops.first_reported(fin_ops.select_ytd(tables(spark, data_dir).std_income))


def canonical_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One name per company: the name on its latest filing."""
    return fin_ops.canonical_names(tables(spark, data_dir).filing_sub)


def select_active_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market caps of tickers the vendor marks as actively trading."""
    from ledgerpanel.sources.vendor import company_profiles

    return market_ops.active_caps(market_caps_frame(spark, data_dir), company_profiles(tables(spark, data_dir).vendor_payloads))



# ---- SQL statements of the same results, for checking the jobs against DuckDB ----------------
# Each constant states one job's result over the landed tables registered as views.

YTD_PREDICATE = "(fp = 'Q1' OR (fp = 'Q2' AND qtrs = 2) OR (fp = 'Q3' AND qtrs = 3) OR (fp = 'FY' AND qtrs = 4))"

MARKET_CAPS_SQL = """
WITH long AS (
    SELECT cik, ticker, CAST(strptime(substr(cap_column, 5), '%Y_%m_%d') AS DATE) AS date,
           CAST(cap AS DOUBLE) AS market_cap
    FROM (UNPIVOT cap_sheet ON COLUMNS('^cap_') INTO NAME cap_column VALUE cap)
    WHERE cap IS NOT NULL
), lagged AS (
    SELECT *, lag(market_cap, 1) OVER w AS p1, lag(market_cap, 4) OVER w AS p4, lag(market_cap, 8) OVER w AS p8
    FROM long WINDOW w AS (PARTITION BY cik, ticker ORDER BY date)
)
SELECT cik, ticker, date, market_cap,
       market_cap - p1 AS mc_qtr_growth, CASE WHEN p1 <> 0 THEN (market_cap - p1) / p1 END AS mc_qtr_growth_pct,
       market_cap - p4 AS mc_yr_growth, CASE WHEN p4 <> 0 THEN (market_cap - p4) / p4 END AS mc_yr_growth_pct,
       market_cap - p8 AS mc_2yr_growth, CASE WHEN p8 <> 0 THEN (market_cap - p8) / p8 END AS mc_2yr_growth_pct,
       CAST(CASE WHEN market_cap <= 2000 THEN 1 ELSE 0 END AS INTEGER) AS small_cap,
       CAST(CASE WHEN market_cap < 300 THEN 1 ELSE 0 END AS INTEGER) AS micro_cap,
       CAST(year(date) AS VARCHAR) || '-Q' || CAST(quarter(date) AS VARCHAR) AS quarter
FROM lagged
"""

SMALL_CAP_WINNERS_SQL = f"""
WITH caps AS ({MARKET_CAPS_SQL}),
y AS (SELECT *, year(date) AS year, count(*) OVER (PARTITION BY cik, year(date)) AS n_year FROM caps),
c AS (SELECT * FROM y WHERE n_year = 4),
h AS (SELECT *, count(*) OVER (PARTITION BY cik) AS n_cik FROM c),
k AS (SELECT *, lead(mc_yr_growth_pct, 4) OVER (PARTITION BY cik, ticker ORDER BY date) AS forward_growth FROM h WHERE n_cik >= 12)
SELECT cik, ticker, quarter, market_cap, forward_growth FROM k
WHERE forward_growth IS NOT NULL AND small_cap = 1 AND forward_growth > 0.5
"""

_INC = ["Revenues", "CostOfRevenue", "GrossProfit", "OperatingExpenses", "OperatingIncomeLoss", "PretaxIncomeLoss",
        "IncomeTaxExpense", "ContinuingIncomeLoss", "DiscontinuedIncomeLoss", "ProfitLoss", "NoncontrollingIncome",
        "NetIncomeLoss"]
_DECUM = ", ".join(f"coalesce({m} - lag({m}) OVER w, {m}) AS {m}" for m in _INC)
_DECUM_ORDER = "date, filed, adsh, name, " + ", ".join(f"{m} NULLS FIRST" for m in _INC)

FINANCIALS_SQL = f"""
WITH bs AS (
    SELECT DISTINCT * EXCLUDE (coreg, report, form, fye, qtrs) FROM std_balance
), inc0 AS (
    SELECT DISTINCT * EXCLUDE (coreg, report, form, fye, qtrs) FROM std_income WHERE {YTD_PREDICATE}
), inc AS (
    SELECT adsh, cik, name, fy, fp, date, filed, ddate, {_DECUM}
    FROM (SELECT * FROM inc0 WHERE year(date) BETWEEN 2010 AND 2024)
    WINDOW w AS (PARTITION BY cik, fy ORDER BY {_DECUM_ORDER})
), cf AS (
    SELECT DISTINCT * EXCLUDE (coreg, report, form, fye, qtrs) FROM std_cashflow WHERE {YTD_PREDICATE}
), j AS (
    SELECT bs.*, inc.* EXCLUDE (adsh, cik, name, fy, fp, date, filed, ddate),
           cf.* EXCLUDE (adsh, cik, name, fy, fp, date, filed, ddate)
    FROM (SELECT * FROM bs WHERE year(date) BETWEEN 2010 AND 2024) bs
    JOIN inc ON bs.adsh IS NOT DISTINCT FROM inc.adsh AND bs.cik IS NOT DISTINCT FROM inc.cik
        AND bs.name IS NOT DISTINCT FROM inc.name AND bs.fy IS NOT DISTINCT FROM inc.fy
        AND bs.fp IS NOT DISTINCT FROM inc.fp AND bs.date IS NOT DISTINCT FROM inc.date
        AND bs.filed IS NOT DISTINCT FROM inc.filed AND bs.ddate IS NOT DISTINCT FROM inc.ddate
    JOIN (SELECT * FROM cf WHERE year(date) BETWEEN 2010 AND 2024) cf
        ON bs.adsh IS NOT DISTINCT FROM cf.adsh AND bs.cik IS NOT DISTINCT FROM cf.cik
        AND bs.name IS NOT DISTINCT FROM cf.name AND bs.fy IS NOT DISTINCT FROM cf.fy
        AND bs.fp IS NOT DISTINCT FROM cf.fp AND bs.date IS NOT DISTINCT FROM cf.date
        AND bs.filed IS NOT DISTINCT FROM cf.filed AND bs.ddate IS NOT DISTINCT FROM cf.ddate
)
SELECT DISTINCT j.cik, j.name, j.date, j.filed,
       CAST(year(j.date) AS VARCHAR) || '-Q' || CAST(quarter(j.date) AS VARCHAR) AS quarter,
       CAST(year(j.date) AS INTEGER) AS year, s.afs,
       CASE WHEN s.sic IS NULL THEN NULL ELSE substr(lpad(CAST(s.sic AS VARCHAR), 4, '0'), 1, 2) END AS sic_2d,
       j.* EXCLUDE (adsh, cik, name, fy, fp, date, filed, ddate)
FROM j LEFT JOIN filing_sub s ON j.adsh = s.adsh
"""

MACRO_KEPT_SQL = """
WITH m AS (
    SELECT *, TRY_CAST(value AS DOUBLE) AS num,
           CASE series_id WHEN 'GDP_MONTHLY_IDX' THEN 'GDP' WHEN 'POLICY_RATE' THEN 'interest_rate'
                          WHEN 'UNEMP_RATE' THEN 'unemployment_rate' WHEN 'MEDIAN_CPI_YOY' THEN 'median_cpi' END AS indicator
    FROM macro_obs
    WHERE series_id IN ('GDP_MONTHLY_IDX', 'POLICY_RATE', 'UNEMP_RATE', 'MEDIAN_CPI_YOY')
), k AS (
    SELECT *, row_number() OVER (PARTITION BY series_id, obs_date ORDER BY realtime_start NULLS LAST, num NULLS LAST) AS rn FROM m
)
SELECT indicator, last_day(TRY_CAST(obs_date AS DATE)) AS date, obs_date, num AS value FROM k WHERE rn = 1
"""

MACRO_ALIGNED_SQL = f"""
WITH kept AS ({MACRO_KEPT_SQL})
SELECT date,
       arg_max(struct_pack(v := value), obs_date) FILTER (WHERE indicator = 'GDP').v AS GDP,
       arg_max(struct_pack(v := value), obs_date) FILTER (WHERE indicator = 'interest_rate').v AS interest_rate,
       arg_max(struct_pack(v := value), obs_date) FILTER (WHERE indicator = 'unemployment_rate').v AS unemployment_rate,
       arg_max(struct_pack(v := value), obs_date) FILTER (WHERE indicator = 'median_cpi').v AS median_cpi
FROM kept GROUP BY date
"""

MACRO_SQL = f"""
WITH a AS ({MACRO_ALIGNED_SQL})
SELECT date,
       last_value(GDP IGNORE NULLS) OVER w AS GDP,
       last_value(interest_rate IGNORE NULLS) OVER w AS interest_rate,
       last_value(unemployment_rate IGNORE NULLS) OVER w AS unemployment_rate,
       last_value(median_cpi IGNORE NULLS) OVER w AS median_cpi
FROM a WHERE date >= DATE '2010-01-01'
WINDOW w AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

ALIGN_MACRO_CALENDAR_SQL = f"""
WITH cal AS (
    SELECT DISTINCT last_day(CAST(d AS DATE)) AS date
    FROM range(DATE '2010-01-01', DATE '2024-09-02', INTERVAL 1 MONTH) t(d)
), a AS ({MACRO_ALIGNED_SQL})
SELECT cal.date, a.GDP, a.interest_rate, a.unemployment_rate, a.median_cpi FROM cal LEFT JOIN a USING (date)
"""

MACRO_ALIGNMENT_REPORT_SQL = f"""
WITH a AS ({ALIGN_MACRO_CALENDAR_SQL}),
l AS (
    SELECT 'GDP' AS indicator, date, GDP AS v FROM a
    UNION ALL SELECT 'interest_rate', date, interest_rate FROM a
    UNION ALL SELECT 'unemployment_rate', date, unemployment_rate FROM a
    UNION ALL SELECT 'median_cpi', date, median_cpi FROM a
), f AS (SELECT *, count(v) OVER (PARTITION BY indicator ORDER BY date) AS seen FROM l)
SELECT indicator, count(*) AS months, count(*) FILTER (v IS NULL) AS missing,
       count(*) FILTER (v IS NULL AND seen > 0) AS filled, count(*) FILTER (v IS NULL AND seen = 0) AS unfilled
FROM f GROUP BY indicator
"""

MACRO_QUARTERLY_SQL = f"""
WITH m AS ({MACRO_SQL})
SELECT last_day(make_date(year(date), quarter(date) * 3, 1)) AS quarter_end,
       avg(GDP) AS GDP, avg(interest_rate) AS interest_rate, avg(unemployment_rate) AS unemployment_rate,
       avg(median_cpi) AS median_cpi
FROM m GROUP BY 1
"""

PANEL_SQL = f"""
WITH f AS ({FINANCIALS_SQL}), m AS ({MACRO_SQL}), c AS ({MARKET_CAPS_SQL}),
j AS (
    SELECT f.*, m.GDP, m.interest_rate, m.unemployment_rate, m.median_cpi,
           c.ticker, c.market_cap, c.mc_qtr_growth, c.mc_qtr_growth_pct, c.mc_yr_growth, c.mc_yr_growth_pct,
           c.mc_2yr_growth, c.mc_2yr_growth_pct, c.small_cap, c.micro_cap
    FROM f LEFT JOIN m ON f.date = m.date JOIN c ON f.cik = c.cik AND f.quarter = c.quarter
), y AS (SELECT *, count(*) OVER (PARTITION BY cik, year) AS n_year FROM j),
h AS (SELECT *, count(*) OVER (PARTITION BY cik) AS n_cik FROM y WHERE n_year = 4)
SELECT DISTINCT * EXCLUDE (n_year, n_cik) FROM h WHERE n_cik >= 12
"""

PRICE_PANEL_SQL = f"""
WITH f AS ({FINANCIALS_SQL}), m AS ({MACRO_SQL}), c AS ({MARKET_CAPS_SQL}), p AS ({PRICE_QUARTERLY_ROLLUP_SQL}),
j AS (
    SELECT f.*, m.GDP, m.interest_rate, m.unemployment_rate, m.median_cpi,
           c.ticker, c.market_cap, c.mc_qtr_growth, c.mc_qtr_growth_pct, c.mc_yr_growth, c.mc_yr_growth_pct,
           c.mc_2yr_growth, c.mc_2yr_growth_pct, c.small_cap, c.micro_cap, p.avg_close, p.volume_total, p.volatility
    FROM f LEFT JOIN m ON f.date = m.date JOIN c ON f.cik = c.cik AND f.quarter = c.quarter
    JOIN p ON c.ticker = p.ticker AND c.quarter = p.quarter
), y AS (SELECT *, count(*) OVER (PARTITION BY cik, year) AS n_year FROM j),
h AS (SELECT *, count(*) OVER (PARTITION BY cik) AS n_cik FROM y WHERE n_year = 4)
SELECT DISTINCT * EXCLUDE (n_year, n_cik) FROM h WHERE n_cik >= 12
"""

CROSS_SECTION_MEAN_SQL = f"""
WITH p AS ({PANEL_SQL})
SELECT date, count(*) AS companies, avg(Revenues) AS Revenues, avg(GrossProfit) AS GrossProfit,
       avg(ProfitLoss) AS ProfitLoss, avg(NetIncomeLoss) AS NetIncomeLoss
FROM p GROUP BY date
"""

LATEST_COMPANY_SNAPSHOT_SQL = f"""
WITH p AS ({PANEL_SQL}), r AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC, filed DESC, Revenues DESC NULLS LAST) AS rn FROM p
)
SELECT ticker, name, date, market_cap, Revenues, GrossProfit, ProfitLoss AS net_income,
       NetCashOperating AS operating_cash_flow
FROM r WHERE rn = 1
"""

ENTITY_HISTORY_SQL = f"""
WITH p AS ({PANEL_SQL})
SELECT ticker, date, quarter, filed, market_cap, Revenues, NetIncomeLoss FROM p
WHERE ticker IN (SELECT DISTINCT upper(trim(ticker)) FROM score_requests)
"""

SELECT_YTD_INCOME_SQL = f"SELECT * FROM std_income WHERE {YTD_PREDICATE}"

DECUMULATE_INCOME_SQL = f"""
WITH i AS (SELECT DISTINCT * FROM std_income WHERE {YTD_PREDICATE})
SELECT adsh, cik, fy, fp, date, filed, {_DECUM}
FROM i WINDOW w AS (PARTITION BY cik, fy ORDER BY {_DECUM_ORDER})
"""

AS_FIRST_REPORTED_SQL = f"""
SELECT cik, fy, fp, {", ".join(f"arg_min({m}, struct_pack(f := filed, a := adsh, v := {m})) FILTER (WHERE {m} IS NOT NULL) AS {m}" for m in _INC)}
FROM std_income WHERE {YTD_PREDICATE} GROUP BY cik, fy, fp
"""

CANONICAL_COMPANY_NAMES_SQL = """
SELECT cik, arg_max(name, struct_pack(f := coalesce(filed, -2147483648), a := adsh)) AS name,
       count(DISTINCT name) AS names
FROM filing_sub GROUP BY cik
"""

SELECT_ACTIVE_ENTITIES_SQL = f"""
WITH caps AS ({MARKET_CAPS_SQL}),
prof AS (
    SELECT p.payload_id, p.fetched_at, e.value ->> 'symbol' AS ticker,
           CAST(e.value ->> 'isActivelyTrading' AS BOOLEAN) AS active,
           TRY_CAST(e.value ->> 'marketCap' AS DOUBLE) AS market_cap,
           TRY_CAST(e.value ->> 'sharesOutstanding' AS DOUBLE) AS shares
    FROM vendor_payloads p, json_each(p.body) e
    WHERE p.endpoint = 'profile' AND p.status = 200 AND p.body IS NOT NULL AND json_valid(p.body)
), latest AS (
    SELECT upper(trim(ticker)) AS t, active,
           row_number() OVER (PARTITION BY upper(trim(ticker)) ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM prof WHERE market_cap IS NOT NULL OR shares IS NOT NULL
)
SELECT cik, ticker, date, market_cap FROM caps
WHERE upper(trim(ticker)) IN (SELECT t FROM latest WHERE rn = 1 AND active)
"""
