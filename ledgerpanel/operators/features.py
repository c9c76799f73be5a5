"""Model features: median imputation, robust scaling, mode imputation and one-hot encoding.

``FeaturePreparer.fit`` computes the statistics with distributed
aggregations (exact quantiles by default, sketches in the approximate
mode); only those statistics - one row per feature and category - reach
the driver. ``PreparedFeatures.transform`` is a single projection of
built-in expressions, so scoring stays inside generated code.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpanel.functions.scalars import quarter_of_year
from ledgerpanel.operators.stats import exact_quantiles, median_and_imputed_quantiles
from ledgerpanel.schemas import BALANCE_MEASURES, CASHFLOW_MEASURES, INCOME_MEASURES, MACRO_COLUMNS
from ledgerpanel.sources.sinks import latest_version, new_version

NUMERIC_FEATURES = BALANCE_MEASURES + INCOME_MEASURES + CASHFLOW_MEASURES + MACRO_COLUMNS + ["market_cap"]
CATEGORICAL_FEATURES = ["sic_2d", "afs", "qtr"]
# Never features: identifiers, dates, growth measures and labels.
NON_FEATURES = ["cik", "ticker", "name", "date", "filed", "quarter", "year", "small_cap", "micro_cap", "target",
                "forward_growth", "mc_qtr_growth", "mc_qtr_growth_pct", "mc_yr_growth", "mc_yr_growth_pct",
                "mc_2yr_growth", "mc_2yr_growth_pct"]


def with_quarter_of_year(df: DataFrame) -> DataFrame:
    """Add ``qtr`` (the 'Qn' part of ``quarter``) when absent."""
    return df if "qtr" in df.columns else df.withColumn("qtr", quarter_of_year("quarter"))


def feature_roles(df: DataFrame, exclude: list[str] = NON_FEATURES) -> tuple[list[str], list[str]]:
    """Numeric and categorical feature columns by type, leaving out identifiers and labels."""
    numeric, categorical = [], []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        kind = f.dataType.typeName()
        if kind in ("double", "float", "integer", "long", "short", "decimal"):
            numeric.append(f.name)
        elif kind == "string":
            categorical.append(f.name)
    return numeric, categorical


def _long(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("double").alias("x")) for c in cols])).alias("s")
    ).select("s.c", "s.x")


def _quantile_table(df: DataFrame, cols: list[str], probs: list[float], exact: bool, accuracy: int) -> dict[str, dict[float, float]]:
    if not cols:
        return {}
    if exact:
        rows = exact_quantiles(_long(df, cols), "c", "x", probs).collect()
        out: dict[str, dict[float, float]] = {}
        for r in rows:
            out.setdefault(r["g"], {})[round(r["p"], 6)] = r["q"]
        return out
    agg = df.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(c) for c in cols]).first()
    return {c: dict(zip([round(p, 6) for p in probs], agg[c])) for c in cols if agg[c] is not None}


@dataclass
class PreparedFeatures:
    """Fitted statistics and the projection that turns rows into feature arrays."""

    numeric: list[str]
    categorical: list[str]
    medians: dict[str, float | None] = field(default_factory=dict)
    q1: dict[str, float | None] = field(default_factory=dict)
    q3: dict[str, float | None] = field(default_factory=dict)
    modes: dict[str, str | None] = field(default_factory=dict)
    categories: dict[str, list[str]] = field(default_factory=dict)

    def numeric_exprs(self) -> list:
        out = []
        for c in self.numeric:
            med = self.medians.get(c)
            if med is None:
                out.append(F.lit(0.0))
                continue
            iqr = (self.q3.get(c) or 0.0) - (self.q1.get(c) or 0.0)
            div = iqr if iqr != 0 else 1.0
            filled = F.coalesce(F.col(c).cast("double"), F.lit(float(med)))
            out.append((filled - F.lit(float(med))) / F.lit(float(div)))
        return out

    def categorical_exprs(self) -> list:
        out = []
        for c in self.categorical:
            filled = F.coalesce(F.col(c).cast("string"), F.lit(self.modes.get(c)))
            for v in self.categories.get(c, []):
                out.append(F.when(filled == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)))
        return out

    def output_names(self) -> list[str]:
        return list(self.numeric) + [f"{c}={v}" for c in self.categorical for v in self.categories.get(c, [])]

    def transform(self, df: DataFrame, keep: list[str] | None = None, output: str = "features") -> DataFrame:
        """Rows with a ``features`` array: scaled numeric values, then one-hot blocks."""
        df = with_quarter_of_year(df) if "qtr" in self.categorical else df
        cols = keep if keep is not None else df.columns
        return df.select(*cols, F.array(*(self.numeric_exprs() + self.categorical_exprs())).alias(output))

    def to_json(self) -> str:
        return json.dumps(self.__dict__, sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "PreparedFeatures":
        return cls(**json.loads(text))

    def save(self, spark: SparkSession, path: str) -> str:
        """Store the statistics as a one-row table in a new version folder under ``path``."""
        target = new_version(path)
        spark.createDataFrame([(self.to_json(),)], "spec string").coalesce(1).write.mode("errorifexists").parquet(target)
        return target

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PreparedFeatures":
        """The newest completely saved statistics under ``path``."""
        found = latest_version(spark, path, "_SUCCESS")
        if found is None:
            raise FileNotFoundError(f"no saved preparer under {path}")
        return cls.from_json(spark.read.parquet(found).first()["spec"])


class FeaturePreparer:
    """Fits median imputation and robust scaling for numeric columns, and mode
    imputation and one-hot encoding for categorical columns.

    ``exact=True`` uses exact quantiles with linear interpolation;
    ``exact=False`` uses quantile sketches whose rank error is at most
    1 / ``accuracy`` of the count.
    """

    def __init__(self, numeric: list[str] = NUMERIC_FEATURES, categorical: list[str] = CATEGORICAL_FEATURES,
                 exact: bool = True, accuracy: int = 10000):
        self.numeric = list(numeric)
        self.categorical = list(categorical)
        self.exact = exact
        self.accuracy = accuracy

    def fit(self, df: DataFrame) -> PreparedFeatures:
        df = with_quarter_of_year(df) if "qtr" in self.categorical else df
        if self.exact and self.numeric:
            # One distributed sort gives the medians and the quartiles of the median-filled columns.
            total = df.count()
            stats = median_and_imputed_quantiles(_long(df, self.numeric), total, [0.25, 0.75])
            medians = {c: stats.get(c, {}).get("median") for c in self.numeric}
            q1 = {c: stats.get(c, {}).get(0.25) for c in self.numeric}
            q3 = {c: stats.get(c, {}).get(0.75) for c in self.numeric}
        else:
            med = _quantile_table(df, self.numeric, [0.5], self.exact, self.accuracy)
            medians = {c: med.get(c, {}).get(0.5) for c in self.numeric}
            present = [c for c in self.numeric if medians[c] is not None]
            imputed = df.select(*[F.coalesce(F.col(c).cast("double"), F.lit(float(medians[c]))).alias(c) for c in present])
            qs = _quantile_table(imputed, present, [0.25, 0.75], self.exact, self.accuracy)
            q1 = {c: qs.get(c, {}).get(0.25) for c in self.numeric}
            q3 = {c: qs.get(c, {}).get(0.75) for c in self.numeric}
        modes, categories = {}, {}
        if self.categorical:
            long = df.select(
                F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("x")) for c in self.categorical])).alias("s")
            ).select("s.c", "s.x")
            counts = long.groupBy("c", "x").count().collect()  # one row per category value
            for c in self.categorical:
                seen = [(r["x"], r["count"]) for r in counts if r["c"] == c and r["x"] is not None]
                mode = min(seen, key=lambda t: (-t[1], t[0]))[0] if seen else None
                modes[c] = mode
                has_null = any(r["c"] == c and r["x"] is None for r in counts)
                values = {v for v, _ in seen} | ({mode} if has_null and mode is not None else set())
                categories[c] = sorted(values)
        return PreparedFeatures(self.numeric, self.categorical, medians, q1, q3, modes, categories)
