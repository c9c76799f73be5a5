"""Per-company forecasts: least squares over expanding folds, a pooled regression and ARIMA(1,1,1).

A regression sees one company's quarterly history (or the per-date cross
section), a group bounded by the calendar rather than by the data volume, so
grouped ``applyInPandas`` with a small NumPy solve is the natural unit. ARIMA
needs only lagged values and sums of their products, which Spark's windows
and aggregations give for all companies at once.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

REGRESSORS = ["Revenues", "GrossProfit", "ProfitLoss"]
TARGET = "NetIncomeLoss"


def least_squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Intercept and slopes; the minimum-norm solution when the system is singular."""
    design = np.column_stack([np.ones(len(x)), x])
    return np.linalg.lstsq(design, y, rcond=None)[0]


def predict(coef: np.ndarray, x: np.ndarray) -> np.ndarray:
    return coef[0] + x @ coef[1:]


def _fold_errors(pdf: pd.DataFrame) -> pd.DataFrame:
    train = pdf[pdf["role"] == "train"]
    test = pdf[pdf["role"] == "test"]
    coef = least_squares(train[REGRESSORS].to_numpy(float), train[TARGET].to_numpy(float))
    err = test[TARGET].to_numpy(float) - predict(coef, test[REGRESSORS].to_numpy(float))
    return pd.DataFrame({"cik": [int(pdf["cik"].iloc[0])], "fold": [int(pdf["fold"].iloc[0])],
                         "mse": [float(np.mean(err ** 2))], "mae": [float(np.mean(np.abs(err)))]})


def entity_regression(series: DataFrame, folds: DataFrame) -> DataFrame:
    """Per company, mean test MSE and MAE of the fold-wise least-squares fits."""
    rows = folds.join(series.select("cik", "date", TARGET, *REGRESSORS), ["cik", "date"])
    per_fold = rows.groupBy("cik", "fold").applyInPandas(_fold_errors, "cik long, fold int, mse double, mae double")
    return per_fold.groupBy("cik").agg(F.count(F.lit(1)).cast("int").alias("folds"), F.avg("mse").alias("mse"), F.avg("mae").alias("mae"))


def _pooled(pdf: pd.DataFrame) -> pd.DataFrame:
    train = pdf[pdf["split"] == "train"]
    test = pdf[pdf["split"] == "test"]
    out = {"train_rows": [len(train)], "test_rows": [len(test)], "mse": [None], "mae": [None], "r2": [None]}
    if len(train) and len(test):
        coef = least_squares(train[REGRESSORS].to_numpy(float), train[TARGET].to_numpy(float))
        y = test[TARGET].to_numpy(float)
        err = y - predict(coef, test[REGRESSORS].to_numpy(float))
        sst = float(np.sum((y - y.mean()) ** 2))
        out.update(mse=[float(np.mean(err ** 2))], mae=[float(np.mean(np.abs(err)))],
                   r2=[1 - float(np.sum(err ** 2)) / sst if sst > 0 else None])
    return pd.DataFrame(out)


def pooled_regression(dated: DataFrame) -> DataFrame:
    """Least squares on the per-date means with an 80/20 chronological hold-out.

    ``dated`` has one row per date (a size bounded by the calendar); the
    single fit runs in one grouped task.
    """
    cols = [TARGET, *REGRESSORS]
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    filled = dated.select("date", *[F.last(c, ignorenulls=True).over(w).alias(c) for c in cols]).na.drop("any", subset=cols)
    n = filled.select(F.count(F.lit(1))).scalar()
    pos = F.row_number().over(Window.orderBy("date"))
    split = filled.withColumn("split", F.when(pos <= F.floor(n * 0.8), "train").otherwise("test"))
    return split.withColumn("_g", F.lit(0)).groupBy("_g").applyInPandas(
        lambda pdf: _pooled(pdf), "train_rows bigint, test_rows bigint, mse double, mae double, r2 double"
    )


# ---- ARIMA(1,1,1) by two least-squares fits ----------------------------------------------------------

#: Differences that the first fit looks back on to find the shocks.
LONG_LAGS = 4
MIN_ARIMA_ROWS = 8
FOLDS = 5
#: Coefficients are kept within the range of stable series.
STABLE = 0.99


@F.pandas_udf(ArrayType(DoubleType()))
def solve(covariances: pd.Series, targets: pd.Series) -> pd.Series:
    """The slopes of many small least-squares fits from their covariances, row by row; the shortest ones if several fit."""
    a = np.stack(covariances.to_numpy())
    width = int(round(a.shape[1] ** 0.5))
    slopes = np.linalg.pinv(a.reshape(-1, width, width), hermitian=True) @ np.stack(targets.to_numpy())[:, :, None]
    return pd.Series(list(slopes[:, :, 0]))


def grouped_least_squares(df: DataFrame, by: list[str], target: str, regressors: list[str]) -> DataFrame:
    """Intercept and slopes per group: ``*by, fitted_rows, coef`` with the intercept first.

    Only sums of products are gathered, with partial sums before the shuffle.
    Rows with a null among the variables do not count.
    """
    rows = df.na.drop("any", subset=[target, *regressors])
    sums = rows.groupBy(*by).agg(
        F.count("*").alias("fitted_rows"),
        F.array(*[F.covar_pop(x, y) for x in regressors for y in regressors]).alias("xx"),
        F.array(*[F.covar_pop(x, target) for x in regressors]).alias("xy"),
        F.array(*[F.avg(x) for x in regressors]).alias("x"), F.avg(target).alias("y"))
    fitted = sums.withColumn("slopes", solve("xx", "xy"))
    products = F.zip_with("slopes", "x", lambda s, x: s * x)
    intercept = F.col("y") - F.aggregate(products, F.lit(0.0), lambda total, p: total + p)
    return fitted.select(*by, "fitted_rows", F.concat(F.array(intercept), "slopes").alias("coef"))


def _fitted(coef: str, regressors: list[str]) -> Column:
    out = F.get(coef, F.lit(0))
    for i, name in enumerate(regressors, 1):
        out = out + F.get(coef, F.lit(i)) * F.col(name)
    return out


def fit_arima(series: DataFrame, by: list[str]) -> DataFrame:
    """ARIMA(1,1,1) of ``y`` in the order of ``pos`` for every group at once.

    A long autoregression of the differences leaves residuals that stand for
    the shocks; regressing each difference on the one before it and on the
    shock before it then gives both coefficients. Output: ``*by, const, phi,
    theta, sigma2, loglik``, the last level, difference and shock, and
    ``fitted``, the one-step predictions of the levels in order.
    """
    w = Window.partitionBy(*by).orderBy("pos")
    lags = [f"w{i}" for i in range(1, LONG_LAGS + 1)]
    rows = series.select(*by, "pos", "y", (F.col("y") - F.lag("y").over(w)).alias("w"))
    rows = rows.select("*", *[F.lag("w", i).over(w).alias(name) for i, name in enumerate(lags, 1)])
    long = grouped_least_squares(rows, by, "w", lags).withColumnRenamed("coef", "long").drop("fitted_rows")
    rows = rows.join(long, by).withColumn("shock", F.col("w") - _fitted("long", lags))
    rows = rows.withColumn("shock1", F.lag("shock").over(w)).drop("long")
    short = grouped_least_squares(rows, by, "w", ["w1", "shock1"])

    def stable(i: int) -> Column:
        return F.greatest(F.lit(-STABLE), F.least(F.lit(STABLE), F.get("coef", F.lit(i))))

    rows = rows.join(short.select(*by, F.array(F.get("coef", F.lit(0)), stable(1), stable(2)).alias("coef")), by)
    rows = rows.withColumn("rest", F.col("w") - _fitted("coef", ["w1", "shock1"]))
    found = rows.groupBy(*by).agg(
        F.first("coef").alias("coef"), F.avg(F.col("rest") ** 2).alias("sigma2"), F.count("rest").alias("n"),
        F.max_by(F.struct("y", "w", F.coalesce("rest", F.lit(0.0)).alias("shock")), "pos").alias("last"),
        F.array_sort(F.collect_list(F.when(F.col("rest").isNotNull(), F.struct("pos", (F.col("y") - F.col("rest")).alias("level"))))).alias("f"))
    loglik = F.when(F.col("sigma2") > 0, -F.col("n") / 2 * (F.log(2 * math.pi * F.col("sigma2")) + 1))
    return found.select(*by, *[F.get("coef", F.lit(i)).alias(c) for i, c in enumerate(("const", "phi", "theta"))], "sigma2",
                        loglik.alias("loglik"), "last", F.transform("f", lambda x: x["level"]).alias("fitted"))


def forecast_level(steps: Column) -> Column:
    """The level so many steps after the last one of a fit; differences approach their mean by the factor phi each step."""
    first = F.col("const") + F.col("phi") * F.col("last.w") + F.col("theta") * F.col("last.shock")
    mean = F.col("const") / (1 - F.col("phi"))
    return F.col("last.y") + steps * mean + (first - mean) * (1 - F.pow("phi", steps)) / (1 - F.col("phi"))


def entity_arima(series: DataFrame, entity: str = "cik") -> DataFrame:
    """ARIMA(1,1,1) per entity: coefficients, likelihood, fitted levels, one-step forecast and mean squared error over five expanding folds.

    All entities and folds are fitted in the same few jobs. Series under
    eight rows have no fit and say so in ``status``.
    """
    w = Window.partitionBy("entity").orderBy("date", TARGET)
    rows = series.where(F.col(TARGET).isNotNull()).select(F.col(entity).cast("string").alias("entity"), "date", TARGET)
    rows = rows.select("entity", F.col(TARGET).alias("y"), F.row_number().over(w).alias("pos"), F.count("*").over(Window.partitionBy("entity")).alias("rows"))
    block = F.floor(F.col("rows") / (FOLDS + 1))
    # Fold 0 holds the whole series, fold f all but its last blocks; the block after it is its test.
    parts = rows.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(FOLDS)))).withColumn(
        "end", F.when(F.col("fold") == 0, F.col("rows")).otherwise(F.col("rows") - (FOLDS + 1 - F.col("fold")) * block))
    parts = parts.where((F.col("rows") >= MIN_ARIMA_ROWS) & (F.col("end") >= MIN_ARIMA_ROWS))
    fits = fit_arima(parts.where("pos <= end"), ["entity", "fold"]).where("phi IS NOT NULL")
    tests = parts.where((F.col("fold") > 0) & (F.col("pos") > F.col("end")) & (F.col("pos") <= F.col("end") + block))
    errors = tests.join(fits, ["entity", "fold"]).groupBy("entity", "fold").agg(
        F.avg((F.col("y") - forecast_level(F.col("pos") - F.col("end"))) ** 2).alias("mse")).groupBy("entity").agg(F.avg("mse").alias("fold_mse"))
    whole = fits.where("fold = 0").select("entity", "const", "phi", "theta", "sigma2", "loglik", forecast_level(F.lit(1)).alias("forecast"), "fitted")
    out = rows.groupBy("entity").agg(F.count("*").cast("int").alias("rows")).join(whole, "entity", "left").join(errors, "entity", "left")
    return out.select("entity", "rows", F.when(F.col("phi").isNull(), "short_series").otherwise("ok").alias("status"), "const", "phi", "theta",
                      "sigma2", "loglik", "forecast", "fold_mse", "fitted")
