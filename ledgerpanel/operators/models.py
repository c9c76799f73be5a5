"""Classifiers over prepared feature arrays, model storage and evaluation folds.

Estimators are MLlib's (logistic regression, gradient-boosted trees,
perceptron, linear SVM); the kernel SVM composes random Fourier features
(Rahimi and Recht, 2007) computed per Arrow batch with a Platt-style
logistic calibration.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark import SparkContext
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (GBTClassificationModel, GBTClassifier, LinearSVC, LogisticRegression,
                                       MultilayerPerceptronClassifier)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpanel.operators.neighbours import with_neighbours
from ledgerpanel.sources.sinks import latest_version, new_version

# ---- model keys --------------------------------------------------------------------------------

MODEL_TYPES = ("xgb", "rnn", "logistic", "knn", "svm", "mlp")
HORIZONS = {"quarter-ahead": 1, "year-ahead": 4, "two-years-ahead": 8}
THRESHOLDS = {"30%": 0.3, "50%": 0.5}
SEQUENCE_LENGTHS = (4, 8, 12)


@dataclass(frozen=True)
class ModelKey:
    """Which stored model answers a request: type, size mode, horizon, threshold, sequence length."""

    model_type: str
    small_cap: bool
    horizon: str
    threshold: str
    sequence: int | None = None

    def __post_init__(self):
        if self.model_type not in MODEL_TYPES:
            raise ValueError(f"unknown model type {self.model_type!r}")
        if self.horizon not in HORIZONS:
            raise ValueError(f"unknown horizon {self.horizon!r}")
        if self.threshold not in THRESHOLDS:
            raise ValueError(f"unknown threshold {self.threshold!r}")
        if self.model_type == "rnn" and (self.sequence is None or self.sequence < 1):
            raise ValueError(f"unknown sequence length {self.sequence!r}")

    @property
    def rows_ahead(self) -> int:
        return HORIZONS[self.horizon]

    @property
    def cut(self) -> float:
        return THRESHOLDS[self.threshold]

    def path(self, root: str) -> str:
        """Storage folder; the sequence length is part of the key for sequence models only."""
        seq = self.sequence if self.model_type == "rnn" else 0
        return (f"{root.rstrip('/')}/{self.model_type}/small_cap={int(self.small_cap)}/"
                f"horizon={self.rows_ahead}/threshold={int(round(self.cut * 100))}/sequence={seq}")


# ---- estimators --------------------------------------------------------------------------------

def logistic(c: float = 0.001, max_iter: int = 2000, n: int = 1, weight_col: str | None = None) -> LogisticRegression:
    """Ridge logistic regression minimizing Σ log-loss + ||w||² / (2C), intercept unpenalized.

    MLlib minimizes the mean loss plus λ/2 ||w||², so λ = 1 / (C n) with n
    the number of training rows (the total weight when ``weight_col`` is
    given); features are used as given.
    """
    lr = LogisticRegression(featuresCol="fv", labelCol="label", regParam=1.0 / (c * n), elasticNetParam=0.0,
                            standardization=False, maxIter=max_iter, tol=1e-6, fitIntercept=True)
    return lr.setWeightCol(weight_col) if weight_col else lr


def boosted_trees(trees: int = 200, rate: float = 0.01, depth: int = 5, seed: int = 17) -> GBTClassifier:
    """Gradient-boosted trees with log-loss."""
    return GBTClassifier(featuresCol="fv", labelCol="label", maxIter=trees, stepSize=rate, maxDepth=depth,
                         lossType="logistic", seed=seed)


def perceptron(width: int, hidden: tuple[int, ...] = (32, 16), max_iter: int = 200, seed: int = 17) -> MultilayerPerceptronClassifier:
    return MultilayerPerceptronClassifier(featuresCol="fv", labelCol="label", layers=[width, *hidden, 2],
                                          maxIter=max_iter, seed=seed)


def with_vectors(df: DataFrame, features: str = "features", label: str | None = "target") -> DataFrame:
    """Add the MLlib vector column ``fv`` (and a double ``label``)."""
    out = df.withColumn("fv", array_to_vector(features))
    if label and label in df.columns:
        out = out.withColumn("label", F.col(label).cast("double"))
    return out


#: Fewest and most feature values of a partition that a learner iterates over (32 and 128 MB).
PARTITION_VALUES = (4_000_000, 16_000_000)


def partitions_for(spark: SparkSession, values: int) -> int:
    """Partitions for so many feature values: no more than the cores can use, unless they would grow too large."""
    least, most = PARTITION_VALUES
    return max(1, min(spark.sparkContext.defaultParallelism, math.ceil(values / least)), math.ceil(values / most))


@contextmanager
def gathered(df: DataFrame, keep: list[str]) -> Iterator[DataFrame]:
    """The ``keep`` columns of prepared rows, cached in as few partitions as suit their size and the cores.

    Learners run hundreds of short jobs over the same rows. Each job starts a
    task per partition, which answers to the driver, so partitions that follow
    the input files or the shuffles before would cost more than the learning.
    """
    rows = df.select(*keep, F.size("features").alias("_values")).persist()
    values = rows.agg(F.sum("_values")).first()[0] or 0
    data = rows.drop("_values").repartition(partitions_for(df.sparkSession, values)).persist()
    try:
        data.count()
        rows.unpersist()
        yield data
    finally:
        rows.unpersist()
        data.unpersist()


def scored(model, df: DataFrame, keep: list[str]) -> DataFrame:
    """Probability of class 1 and the 0.5-threshold prediction."""
    out = model.transform(with_vectors(df, label=None))
    prob = vector_to_array("probability")[1]
    return out.select(*keep, prob.alias("probability")).withColumn(
        "prediction", F.when(F.col("probability") > 0.5, 1).otherwise(0).cast("int")
    )


def loss_by_trees(model: PipelineModel, df: DataFrame) -> list[float]:
    """The mean log-loss of a boosted-tree pipeline's first 1, 2, ... trees, from one pass over the rows.

    MLlib counts the loss of a margin twice.
    """
    return [x / 2 for x in model.stages[-1].evaluateEachIteration(with_vectors(df))]


def first_trees(model: PipelineModel, n: int) -> PipelineModel:
    """A boosted-tree pipeline cut to its first ``n`` trees."""
    full = model.stages[-1]._java_obj
    jvm, gateway = SparkContext._active_spark_context._jvm, SparkContext._active_spark_context._gateway
    trees = gateway.new_array(jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, n)
    weights = gateway.new_array(jvm.double, n)
    for i in range(n):
        trees[i], weights[i] = full.trees()[i], full.treeWeights()[i]
    cut = jvm.org.apache.spark.ml.classification.GBTClassificationModel(full.uid(), trees, weights, full.numFeatures(), full.numClasses())
    return PipelineModel([*model.stages[:-1], GBTClassificationModel(cut.setFeaturesCol("fv"))])


@dataclass
class GrowthAmount:
    """Growth as a number: a ridge regression, and boosted trees for what it leaves over.

    Predictions stay within the growth seen in training, since single
    features can lie far outside their usual range.
    """

    linear: PipelineModel
    trees: PipelineModel
    low: float
    high: float

    @classmethod
    def fit(cls, df: DataFrame) -> GrowthAmount:
        """Fit on ``features`` and ``actual``."""
        data = with_vectors(df).persist()
        linear = Pipeline(stages=[LinearRegression(featuresCol="fv", labelCol="actual", predictionCol="line", regParam=1e-3)]).fit(data)
        left = linear.transform(data).withColumn("left", F.col("actual") - F.col("line"))
        trees = Pipeline(stages=[GBTRegressor(featuresCol="fv", labelCol="left", predictionCol="rest", maxIter=20, maxDepth=3,
                                              stepSize=0.1, seed=17)]).fit(left)
        low, high = data.agg(F.min("actual"), F.max("actual")).first()
        data.unpersist()
        return cls(linear, trees, low, high)

    def transform(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """The ``keep`` columns of prepared rows and ``predicted``."""
        out = self.trees.transform(self.linear.transform(with_vectors(df, label=None)))
        return out.select(*keep, F.greatest(F.lit(self.low), F.least(F.lit(self.high), F.col("line") + F.col("rest"))).alias("predicted"))

    def save(self, path: str) -> None:
        save_model(self.linear, path + "/linear")
        save_model(self.trees, path + "/trees")


# ---- kernel SVM through random Fourier features -----------------------------------------------

@dataclass
class KernelSVMModel:
    weights: np.ndarray  # (d, D)
    offsets: np.ndarray  # (D,)
    svm: object
    calibration: object

    def features(self, df: DataFrame, keep: list[str]) -> DataFrame:
        w, b = self.weights, self.offsets
        scale = math.sqrt(2.0 / w.shape[1])
        schema = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in keep) + ", z array<double>"

        def lift(batches):
            for pdf in batches:
                x = np.stack(pdf["features"].to_numpy()) if len(pdf) else np.zeros((0, w.shape[0]))
                z = scale * np.cos(x @ w + b)
                out = pdf[keep].copy()
                out["z"] = list(z)
                yield out

        return df.select(*keep, "features").mapInPandas(lift, schema).withColumn("fv", array_to_vector("z"))

    def transform(self, df: DataFrame) -> DataFrame:
        keep = [c for c in df.columns if c not in ("features", "fv")]
        lifted = self.features(df, keep)
        margin = self.svm.transform(lifted).withColumn("m", vector_to_array("rawPrediction")[1])
        cal = margin.withColumn("fv", array_to_vector(F.array("m")))
        return self.calibration.transform(cal.drop("rawPrediction", "prediction", "probability"))


class KernelSVM:
    """RBF-kernel SVM approximated by random Fourier features, with probabilities.

    ``balanced`` weights each class by n / (2 × class rows).
    """

    def __init__(self, gamma: float | None = None, components: int = 256, reg: float = 0.01, balanced: bool = False, seed: int = 17):
        self.gamma, self.components, self.reg, self.balanced, self.seed = gamma, components, reg, balanced, seed

    def fit(self, df: DataFrame) -> KernelSVMModel:
        d = len(df.select("features").first()["features"])
        gamma = self.gamma if self.gamma is not None else 1.0 / max(d, 1)
        rng = np.random.default_rng(self.seed)
        w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(d, self.components))
        b = rng.uniform(0.0, 2.0 * math.pi, size=self.components)
        base = KernelSVMModel(w, b, None, None)
        train = df.withColumn("label", F.col("target").cast("double"))
        if self.balanced:
            n = train.count()
            pos = train.where("label = 1").count()
            w1, w0 = n / (2.0 * max(pos, 1)), n / (2.0 * max(n - pos, 1))
            train = train.withColumn("wt", F.when(F.col("label") == 1, w1).otherwise(w0))
        else:
            train = train.withColumn("wt", F.lit(1.0))
        with gathered(base.features(train, ["label", "wt"]).withColumnRenamed("z", "features"), ["fv", "label", "wt"]) as lifted:
            svm = LinearSVC(featuresCol="fv", labelCol="label", weightCol="wt", regParam=self.reg, maxIter=200).fit(lifted)
            margin = svm.transform(lifted).withColumn("m", vector_to_array("rawPrediction")[1])
            cal_in = margin.select("label", "wt", array_to_vector(F.array("m")).alias("fv"))
            calibration = LogisticRegression(featuresCol="fv", labelCol="label", weightCol="wt", regParam=0.0).fit(cal_in)
        return KernelSVMModel(w, b, svm, calibration)


# ---- nearest neighbours ------------------------------------------------------------------------

def knn_classify(train: DataFrame, test: DataFrame, keys: list[str], k: int = 5) -> DataFrame:
    """Majority vote of the ``k`` nearest training rows by Euclidean distance.

    Each test row is searched on its own, also where keys repeat. Distance
    ties go to the smaller key tuple. Without training rows nothing votes.
    """
    votes = with_neighbours(train, test, keys, k)
    share = F.aggregate("near", F.lit(0.0), lambda total, row: total + row["target"]) / F.size("near")
    return votes.select(*keys, share.alias("probability")).withColumn(
        "prediction", F.when(F.col("probability") > 0.5, 1).otherwise(0).cast("int"))


# ---- choosing a classifier by name ---------------------------------------------------------------

CLASSIFIER_NAMES = ("logistic", "knn", "svm", "mlp", "xgb")


def make_classifier(kind: str, width: int | None = None, n: int = 1, **params):
    """The estimator for a classifier name; other names are rejected."""
    if kind == "logistic":
        return logistic(params.get("c", 0.001), params.get("max_iter", 2000), n)
    if kind == "xgb":
        return boosted_trees()
    if kind == "svm":
        return KernelSVM(balanced=params.get("balanced", False))
    if kind == "mlp":
        if width is None:
            raise ValueError("the perceptron needs the feature width")
        return perceptron(width)
    if kind == "knn":
        return KNN(params.get("k", 5))
    raise ValueError(f"unknown classifier {kind!r}; choose one of {', '.join(CLASSIFIER_NAMES)}")


class KNN:
    """Estimator-shaped wrapper: ``fit`` keeps the training rows, ``transform`` votes."""

    def __init__(self, k: int = 5):
        self.k = k

    def fit(self, df: DataFrame) -> "KNNModel":
        return KNNModel(df, self.k)


class KNNModel:
    def __init__(self, train: DataFrame, k: int):
        self.train, self.k = train, k

    def transform(self, df: DataFrame, keys: list[str]) -> DataFrame:
        return knn_classify(self.train, df, keys, self.k)


def fit_pipeline(estimator, df: DataFrame) -> PipelineModel:
    """Fit on the vectorized rows, gathered while the learner iterates over them."""
    weight = [estimator.getWeightCol()] if estimator.hasParam("weightCol") and estimator.isSet("weightCol") else []
    with gathered(with_vectors(df), ["fv", "label", *weight]) as data:
        return Pipeline(stages=[estimator]).fit(data)


def save_model(model: PipelineModel, path: str) -> str:
    """Save a fitted pipeline in a new version folder under ``path``; earlier versions stay."""
    target = new_version(path)
    model.write().save(target)
    return target


def load_model(spark, path: str) -> PipelineModel:
    """The newest completely saved pipeline under ``path``."""
    found = latest_version(spark, path, "metadata/_SUCCESS")
    if found is None:
        raise FileNotFoundError(f"no saved model under {path}")
    return PipelineModel.load(found)

