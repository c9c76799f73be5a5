"""Jobs that label the panel, split it, fold it and score stand-in predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ledgerpanel.operators import labels as ops
from ledgerpanel.operators import metrics
from ledgerpanel.operators.financials import FINANCIAL_COLUMNS, latest_per_date
from ledgerpanel.operators.panel import cross_section_mean as cross_section
from ledgerpanel.plans.common import output_path
from ledgerpanel.plans.panel import FINANCIALS_SQL, PANEL_SQL, financials_frame, stored_panel
from ledgerpanel.sources import sinks


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.forward_growth(stored_panel(spark, data_dir), horizon=4, threshold=0.5, small_cap=False)


def forward_growth_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether cap growth over the next year exceeds 50%, for every row with a future."""
    return _labelled(spark, data_dir).select("cik", "ticker", "date", "filed", "forward_growth", "target")


def threshold_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-row label: trailing yearly growth above 50% for small caps."""
    out = ops.threshold_label(stored_panel(spark, data_dir), "mc_yr_growth_pct", 0.5, small_cap=True)
    return out.select("cik", "ticker", "date", "filed", "growth", "target")


def label_grid_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ticker-quarters hit by each of twelve growth labels; each label's hits go to its own CSV folder."""
    hits = ops.label_grid(stored_panel(spark, data_dir))
    # A fresh folder per run: each label's hits land in their own label=<name> sub-folder.
    sinks.write_csv(hits.hint("rebalance", "label"), sinks.new_version(output_path(spark, data_dir, "label_hits")), by=["label"])
    return hits


def stand_in_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows scored by today's trailing growth: a naive baseline predictor."""
    lab = _labelled(spark, data_dir)
    pred = F.when(F.col("mc_yr_growth_pct").isNotNull() & (F.col("mc_yr_growth_pct") > 0.5), 1).otherwise(0)
    return lab.select(F.col("target").alias("actual"), pred.alias("predicted"))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the trailing-growth baseline."""
    return metrics.binary_metrics(stand_in_scores(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the trailing-growth baseline."""
    return metrics.confusion_matrix(stand_in_scores(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class report of the trailing-growth baseline."""
    return metrics.classification_report(stand_in_scores(spark, data_dir))


def company_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One financials row per company and date: the latest filing, then larger revenues."""
    return latest_per_date(financials_frame(spark, data_dir))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the previous-quarter net income forecast, per year and overall."""
    s = company_series(spark, data_dir)
    w = Window.partitionBy("cik").orderBy("date")
    scored = s.select(
        F.year("date").alias("year"), F.col("NetIncomeLoss").alias("actual"), F.lag("NetIncomeLoss").over(w).alias("forecast")
    ).where(F.col("actual").isNotNull() & F.col("forecast").isNotNull())
    return metrics.regression_metrics(scored, by="year").select(F.col("year").cast("int"), F.col("rows").cast("bigint"), "mse", "mae", "r2")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class weights for target shares 0.4 / 0.6 and the positive rate."""
    return ops.class_weights(_labelled(spark, data_dir))


def group_split(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Each panel ticker wholly in train or test, 20% of tickers in test."""
    return ops.group_split(stored_panel(spark, data_dir).select("ticker"), "ticker", test_size, seed)


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 80% of reporting dates train, the rest test."""
    return ops.chronological_split(cross_section(stored_panel(spark, data_dir)), "date", 0.8)


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company, five expanding-window folds over its dated series."""
    return ops.expanding_folds(company_series(spark, data_dir), "cik", "date", 5)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows dealt into five class-balanced folds."""
    lab = forward_growth_label(spark, data_dir).select("cik", "ticker", "date", "filed", "target")
    return ops.stratified_folds(lab, "target", 5).select("cik", "ticker", "date", "filed", "target", "fold")


# ---- SQL statements of the same results, for checking the jobs against DuckDB ----------------

LABELLED_SQL = f"""
WITH p AS ({PANEL_SQL}),
l AS (SELECT *, lead(mc_yr_growth_pct, 4) OVER (PARTITION BY cik, ticker ORDER BY date, filed) AS forward_growth FROM p)
SELECT *, CAST(CASE WHEN forward_growth > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS target FROM l WHERE forward_growth IS NOT NULL
"""

FORWARD_GROWTH_LABEL_SQL = f"SELECT cik, ticker, date, filed, forward_growth, target FROM ({LABELLED_SQL})"

THRESHOLD_LABEL_SQL = f"""
SELECT cik, ticker, date, filed, mc_yr_growth_pct AS growth,
       CAST(CASE WHEN mc_yr_growth_pct IS NOT NULL AND mc_yr_growth_pct > 0.5 AND small_cap = 1 THEN 1 ELSE 0 END AS INTEGER) AS target
FROM ({PANEL_SQL})
"""

LABEL_GRID_EXPORT_SQL = f"WITH p AS ({PANEL_SQL})\n" + "\nUNION\n".join(
    f"SELECT '{h}_{t}_{size}' AS label, ticker, quarter FROM p WHERE {col} IS NOT NULL AND {col} > {t / 100.0}"
    + (" AND small_cap = 1" if size == "small" else "")
    for h, col in ops.HORIZON_NAMES.items() for t in (30, 50) for size in ("all", "small")
)

_SCORED_SQL = f"""
SELECT target AS actual, CASE WHEN mc_yr_growth_pct IS NOT NULL AND mc_yr_growth_pct > 0.5 THEN 1 ELSE 0 END AS predicted
FROM ({LABELLED_SQL})
"""

_COUNTS_SQL = f"""
SELECT count_if(actual = 1 AND predicted = 1) AS tp, count_if(actual = 0 AND predicted = 1) AS fp,
       count_if(actual = 1 AND predicted = 0) AS fn, count_if(actual = 0 AND predicted = 0) AS tn, count(*) AS n
FROM ({_SCORED_SQL})
"""

BINARY_METRICS_SQL = f"""
WITH c AS ({_COUNTS_SQL}),
m AS (
    SELECT CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n END AS accuracy,
           CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
           CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
    FROM c
)
SELECT accuracy, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m
"""

CONFUSION_MATRIX_SQL = f"""
WITH c AS ({_COUNTS_SQL})
SELECT 1 AS actual, 1 AS predicted, tp AS rows FROM c UNION ALL SELECT 0, 1, fp FROM c
UNION ALL SELECT 1, 0, fn FROM c UNION ALL SELECT 0, 0, tn FROM c
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH c AS ({_COUNTS_SQL}),
k AS (
    SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1, CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
           CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0, CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
           tp + fn AS s1, tn + fp AS s0, CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n END AS acc
    FROM c
), f AS (
    SELECT *, CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
              CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0
    FROM k
)
SELECT '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', acc, acc, acc, n FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted avg', CASE WHEN n = 0 THEN 0.0 ELSE (p0 * s0 + p1 * s1) / n END,
                 CASE WHEN n = 0 THEN 0.0 ELSE (r0 * s0 + r1 * s1) / n END,
                 CASE WHEN n = 0 THEN 0.0 ELSE (f0 * s0 + f1 * s1) / n END, n FROM f
"""

_TIE = ", ".join(f"{c} ASC NULLS LAST" for c in FINANCIAL_COLUMNS if c not in ("cik", "date", "filed", "Revenues"))

COMPANY_SERIES_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY cik, date ORDER BY filed DESC NULLS LAST, Revenues DESC NULLS LAST, {_TIE}) AS rn
    FROM ({FINANCIALS_SQL})
) WHERE rn = 1
"""

REGRESSION_METRICS_SQL = f"""
WITH s AS (
    SELECT year(date) AS year, NetIncomeLoss AS actual, lag(NetIncomeLoss) OVER (PARTITION BY cik ORDER BY date) AS forecast
    FROM ({COMPANY_SERIES_SQL})
), e AS (SELECT * FROM s WHERE actual IS NOT NULL AND forecast IS NOT NULL)
SELECT CAST(year AS INTEGER) AS year, count(*) AS rows, avg((actual - forecast) ^ 2) AS mse, avg(abs(actual - forecast)) AS mae,
       CASE WHEN var_pop(actual) * count(actual) > 0 THEN 1 - sum((actual - forecast) ^ 2) / (var_pop(actual) * count(actual)) END AS r2
FROM e GROUP BY ROLLUP (year)
"""

CLASS_WEIGHTS_SQL = f"""
WITH l AS ({LABELLED_SQL}), c AS (SELECT target, count(*) AS rows FROM l GROUP BY target),
t AS (SELECT count(*) AS n, count_if(target = 1) AS pos FROM l)
SELECT c.target, c.rows, (CASE WHEN c.target = 0 THEN 0.4 ELSE 0.6 END) / c.rows * t.n / 2 AS weight, t.pos / t.n AS positive_rate
FROM c, t
"""

CHRONOLOGICAL_SPLIT_SQL = f"""
WITH d AS (SELECT DISTINCT date FROM ({PANEL_SQL})),
r AS (SELECT date, row_number() OVER (ORDER BY date) AS pos, count(*) OVER () AS n FROM d)
SELECT date, CASE WHEN pos <= floor(n * 0.8) THEN 'train' ELSE 'test' END AS split FROM r
"""

EXPANDING_FOLDS_SQL = f"""
WITH s AS (
    SELECT cik, date, row_number() OVER (PARTITION BY cik ORDER BY date) AS pos, count(*) OVER (PARTITION BY cik) AS n
    FROM ({COMPANY_SERIES_SQL})
), b AS (SELECT *, n // 6 AS b FROM s WHERE n // 6 > 0),
f AS (SELECT b.*, CAST(fold AS INTEGER) AS fold FROM b, range(1, 6) t(fold))
SELECT cik, fold, date, CASE WHEN pos <= n - (6 - fold) * b THEN 'train' ELSE 'test' END AS role
FROM f WHERE pos <= n - (5 - fold) * b
"""

# The seeded hash is the first 13 hex digits of md5('<seed>|<keys>'); fixed-width hex text sorts like the number.
GROUP_SPLIT_SQL = f"""
WITH t AS (SELECT DISTINCT ticker FROM ({PANEL_SQL}) WHERE ticker IS NOT NULL),
r AS (
    SELECT ticker, row_number() OVER (ORDER BY substr(md5('42|' || ticker), 1, 13)) AS pos, count(*) OVER () AS n FROM t
)
SELECT ticker, CASE WHEN pos <= ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM r
"""

STRATIFIED_FOLDS_SQL = f"""
WITH l AS (SELECT cik, ticker, date, filed, target FROM ({LABELLED_SQL})),
r AS (
    SELECT *, row_number() OVER (
        PARTITION BY target
        ORDER BY substr(md5('7|' || CAST(cik AS VARCHAR) || '|' || ticker || '|' || CAST(date AS VARCHAR) || '|'
                            || CAST(filed AS VARCHAR)), 1, 13)) - 1 AS rank
    FROM l
)
SELECT cik, ticker, date, filed, target, CAST(rank % 5 + 1 AS INTEGER) AS fold FROM r
"""
