"""Feature, training and evaluation jobs over the company panel."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import product
from threading import Lock

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerpanel.operators import labels as lab_ops
from ledgerpanel.operators import metrics
from ledgerpanel.operators import models as m
from ledgerpanel.operators.cleaning import stack
from ledgerpanel.operators.features import (NON_FEATURES, NUMERIC_FEATURES, FeaturePreparer, PreparedFeatures, feature_roles,
                                            with_quarter_of_year)
from ledgerpanel.operators.sequences import with_recurrent_state
from ledgerpanel.operators.stats import exact_quantiles
from ledgerpanel.plans.common import held, output_path
from ledgerpanel.plans.panel import panel_version, stored_panel
from ledgerpanel.sources import sinks

KEYS = ["cik", "ticker", "date", "filed"]
_PREPARERS: dict[tuple[str, str, str], PreparedFeatures] = {}
_FITTING = Lock()


def models_root(spark: SparkSession, data_dir: str) -> str:
    return output_path(spark, data_dir, "models")


def full_preparer(spark: SparkSession, data_dir: str) -> PreparedFeatures:
    """The preparer fitted on every panel row (full-data mode), fitted once per application and saved."""
    key = (spark.sparkContext.applicationId, data_dir, panel_version(spark, data_dir))
    with _FITTING:  # models that are trained at the same time wait for one fit
        if key not in _PREPARERS:
            prep = FeaturePreparer().fit(stored_panel(spark, data_dir))
            prep.save(spark, output_path(spark, data_dir, "preparer/full"))
            _PREPARERS[key] = prep
    return _PREPARERS[key]


def feature_preparer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel row as a prepared feature array (medians, robust scaling, one-hot)."""
    return full_preparer(spark, data_dir).transform(stored_panel(spark, data_dir), keep=KEYS)


def robust_scale_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust scaling of the numeric features with quantile sketches (rank error ≤ 0.001 n)."""
    prep = FeaturePreparer(NUMERIC_FEATURES, [], exact=False, accuracy=10000).fit(stored_panel(spark, data_dir))
    return prep.transform(stored_panel(spark, data_dir), keep=KEYS)


def labelled_rows(spark: SparkSession, data_dir: str, horizon: int = 4, threshold: float = 0.5, small_cap: bool = False) -> DataFrame:
    """Panel rows with the forward growth label and the ticker's train/test split."""
    panel = stored_panel(spark, data_dir)
    lab = lab_ops.forward_growth(panel, horizon, threshold, small_cap)
    split = lab_ops.group_split(panel.select("ticker"), "ticker", 0.2, 42)
    return lab.join(split, "ticker")


def prepared_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows with full-data feature arrays and their split."""
    lab = labelled_rows(spark, data_dir)
    return full_preparer(spark, data_dir).transform(lab, keep=KEYS + ["target", "split"])


def _unscored(test: DataFrame) -> DataFrame:
    """Test rows reported without a model (there were no training rows to fit one)."""
    return test.select(*KEYS, "target", F.lit(None).cast("double").alias("probability"),
                       F.lit(None).cast("int").alias("prediction"))


def _train_logistic(train: DataFrame, c: float = 0.001, max_iter: int = 2000, weighted: bool = False) -> PipelineModel:
    if weighted:
        train = lab_ops.with_class_weights(train)
        n = train.select(F.sum("weight")).scalar()
        return m.fit_pipeline(m.logistic(c, max_iter, n, "weight"), train)
    n = train.count()
    return m.fit_pipeline(m.logistic(c, max_iter, n), train)


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge logistic regression (C = 0.001) on training tickers; scores the test tickers' rows."""
    with held(prepared_labelled(spark, data_dir)) as rows:
        if rows.where("split = 'train'").isEmpty():
            return _unscored(rows.where("split = 'test'"))
        model = _train_logistic(rows.where("split = 'train'"))
        m.save_model(model, m.ModelKey("logistic", False, "year-ahead", "50%").path(models_root(spark, data_dir)))
        return m.scored(model, rows.where("split = 'test'"), KEYS + ["target"])


def train_mlp_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perceptron with two hidden layers on training tickers; scores the test tickers' rows.

    Training rows that all carry one label give that label as the probability.
    """
    with held(prepared_labelled(spark, data_dir)) as rows:
        train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
        labels = [r[0] for r in train.select("target").distinct().collect()]
        if not labels:
            return _unscored(test)
        if len(labels) == 1:
            return test.select(*KEYS, "target", F.lit(float(labels[0])).alias("probability"),
                               F.lit(int(labels[0])).alias("prediction"))
        width = len(train.select("features").first()["features"])
        model = m.fit_pipeline(m.make_classifier("mlp", width=width, n=train.count()), train)
        m.save_model(model, m.ModelKey("mlp", False, "year-ahead", "50%").path(models_root(spark, data_dir)))
        return m.scored(model, test, KEYS + ["target"])


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees (200 trees, rate 0.01, depth 5) on all labelled rows, scoring them."""
    with held(prepared_labelled(spark, data_dir)) as rows:
        if rows.isEmpty():
            return _unscored(rows)
        model = m.fit_pipeline(m.boosted_trees(), rows)
        # Where the scorer looks for this key: the preparer beside the model.
        path = m.ModelKey("xgb", False, "year-ahead", "50%").path(models_root(spark, data_dir))
        full_preparer(spark, data_dir).save(spark, path + "/preparer")
        m.save_model(model, path + "/model")
        return m.scored(model, rows, KEYS + ["target"])


def choose_tree_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean log-loss on training and test tickers for every number of boosted trees; ``best`` marks the lowest test loss.

    One model of 200 trees is fitted on the training rows and judged after
    each tree. The model cut to the best number is saved with its preparer.
    """
    schema = "trees int, train_loss double, test_loss double, best boolean"
    rows = labelled_rows(spark, data_dir).persist()
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    if train.isEmpty() or test.isEmpty():
        return spark.createDataFrame([], schema)
    prep = FeaturePreparer().fit(train)
    parts = [prep.transform(part, keep=["target"]).persist() for part in (train, test)]
    model = m.fit_pipeline(m.boosted_trees(), parts[0])
    train_loss, test_loss = (m.loss_by_trees(model, part) for part in parts)
    best = min(range(len(test_loss)), key=test_loss.__getitem__) + 1
    path = output_path(spark, data_dir, "models/monitored")
    prep.save(spark, path + "/preparer")
    m.save_model(m.first_trees(model, best), path + "/model")
    for part in (rows, *parts):
        part.unpersist()
    return spark.createDataFrame([(i, a, b, i == best) for i, (a, b) in enumerate(zip(train_loss, test_loss), 1)], schema)


def predict_growth_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next year's market-cap growth of every labelled row as a number, learned from the training tickers.

    Models, preparer and the errors on the test tickers (mean squared error,
    mean absolute error, R2) are saved.
    """
    rows = labelled_rows(spark, data_dir).withColumnRenamed("forward_growth", "actual").persist()
    train, keep = rows.where("split = 'train'"), [*KEYS, "split", "actual"]
    if train.isEmpty():
        return rows.select(*keep, F.lit(None).cast("double").alias("predicted"))
    prep = FeaturePreparer(*feature_roles(with_quarter_of_year(train), [*NON_FEATURES, "split", "actual"])).fit(train)
    model = m.GrowthAmount.fit(prep.transform(train, keep=["actual"]))
    path = output_path(spark, data_dir, "models/growth_amount")
    prep.save(spark, path + "/preparer")
    model.save(path)
    out = sinks.write_and_read(model.transform(prep.transform(rows, keep=keep), keep), path + "/predictions")
    sinks.write_table(metrics.regression_metrics(out.where("split = 'test'"), "actual", "predicted"), path + "/errors")
    rows.unpersist()
    return out


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-nearest-neighbour vote of each test row among the training rows."""
    rows = prepared_labelled(spark, data_dir)
    votes = m.knn_classify(rows.where("split = 'train'"), rows.where("split = 'test'"), [*KEYS, "target"], 5)
    return votes.select(*KEYS, "target", "probability", "prediction")


def train_kernel_svm(spark: SparkSession, data_dir: str, balanced: bool = True) -> DataFrame:
    """RBF-kernel SVM (random Fourier features) with calibrated probabilities; scores the test rows."""
    with held(prepared_labelled(spark, data_dir)) as rows:
        if rows.where("split = 'train'").isEmpty():
            return _unscored(rows.where("split = 'test'"))
        model = m.KernelSVM(balanced=balanced).fit(rows.where("split = 'train'"))
        out = model.transform(rows.where("split = 'test'").select(*KEYS, "target", "features"))
        return out.select(*KEYS, "target", vector_to_array("probability")[1].alias("probability")).withColumn(
            "prediction", F.when(F.col("probability") > 0.5, 1).otherwise(0).cast("int")
        )


def make_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each classifier name resolved, fitted on the training tickers and evaluated on the test tickers.

    An unknown name is reported as rejected instead of fitted.
    """
    results = []
    with held(prepared_labelled(spark, data_dir)) as rows:
        train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
        n = train.count()
        width = len(rows.select("features").first()["features"]) if n else 0
        for name in ("logistic", "knn", "svm", "mlp", "boosting"):
            if n == 0 and name in m.CLASSIFIER_NAMES:
                results.append((name, "no_training_rows", *[None] * len(METRIC_NAMES)))
                continue
            try:
                est = m.make_classifier(name, width=width, n=n)
            except ValueError:
                results.append((name, "rejected", *[None] * len(METRIC_NAMES)))
                continue
            if name == "knn":
                pred = est.fit(train).transform(test, [*KEYS, "target"])
            elif name == "svm":
                out = est.fit(train).transform(test.select(*KEYS, "target", "features"))
                pred = out.select("target", (vector_to_array("probability")[1] > 0.5).cast("int").alias("prediction"))
            else:
                pred = m.scored(m.fit_pipeline(est, train), test, KEYS + ["target"])
            found = _fold_metrics(pred)
            results.append((name, "fitted", *(found[k] for k in METRIC_NAMES)))
    return spark.createDataFrame(results, "classifier string, status string, " + ", ".join(f"{k} double" for k in METRIC_NAMES))


def _fold_metrics(pred: DataFrame) -> dict[str, float]:
    r = metrics.binary_metrics(pred.select(F.col("target").alias("actual"), F.col("prediction").alias("predicted"))).first()
    return r.asDict()


def _evaluate(train_raw: DataFrame, test_raw: DataFrame, fit_model) -> dict[str, float]:
    """Fit the preparer on ``train_raw`` only, then the model, and score ``test_raw``."""
    prep = FeaturePreparer().fit(train_raw)
    tr = prep.transform(train_raw, keep=KEYS + ["target"])
    te = prep.transform(test_raw, keep=KEYS + ["target"])
    model = fit_model(tr)
    return _fold_metrics(m.scored(model, te, KEYS + ["target"]))


METRIC_NAMES = ["accuracy", "precision", "recall", "f1"]
# Fold fits are independent Spark jobs; running a few at once keeps the executors busy.
FOLD_PARALLELISM = 5


def _cv_table(spark: SparkSession, folds: list[dict], test: dict, extra: dict | None = None) -> DataFrame:
    rows = []
    for name in METRIC_NAMES:
        vals = [f[name] for f in folds]
        rows.append((name, sum(vals) / len(vals) if vals else None, test.get(name), *(extra or {}).values()))
    schema = "metric string, cv_mean double, test double" + "".join(f", {k} double" for k in (extra or {}))
    return spark.createDataFrame(rows, schema)


def cross_validate(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Mean metrics over five ticker-grouped, class-balanced folds beside the test-set values.

    The preparer and the logistic model are refitted inside every fold.
    """
    return cross_validation(labelled_rows(spark, data_dir), k)


def cross_validation(labelled: DataFrame, k: int = 5) -> DataFrame:
    """``metric, cv_mean, test`` of the logistic model on labelled rows with their ``split``."""
    spark = labelled.sparkSession
    with held(labelled) as rows:
        if rows.where("split = 'train'").isEmpty():
            return _cv_table(spark, [], {name: None for name in METRIC_NAMES})
        with held(lab_ops.group_folds(rows.where("split = 'train'"), "ticker", "target", k)) as train:
            with ThreadPoolExecutor(max_workers=FOLD_PARALLELISM) as pool:
                futures = [pool.submit(_evaluate, train.where(F.col("fold") != f), train.where(F.col("fold") == f), _train_logistic)
                           for f in range(1, k + 1)]
                test_result = _evaluate(train, rows.where("split = 'test'"), _train_logistic)
                fold_results = [x.result() for x in futures]
    return _cv_table(spark, fold_results, test_result)


GRID_C = [0.005, 0.007, 0.01, 0.12, 0.15]
GRID_MAX_ITER = [1500, 2000, 2500]


def grid_search(spark: SparkSession, data_dir: str, k: int = 5, parallelism: int = FOLD_PARALLELISM) -> DataFrame:
    """Logistic settings chosen by mean five-fold precision; the best is refitted and saved."""
    rows = prepared_labelled(spark, data_dir).where("split = 'train'").select(*KEYS, "target", "features")
    table, model = search_grid(rows, GRID_C, GRID_MAX_ITER, k, parallelism)
    if model is not None:
        m.save_model(model, m.ModelKey("logistic", False, "year-ahead", "50%").path(models_root(spark, data_dir)) + "-grid")
    return table


def search_grid(rows: DataFrame, cs: list[float], max_iters: list[int], k: int = 5, parallelism: int = FOLD_PARALLELISM) -> tuple[DataFrame, PipelineModel | None]:
    """Mean precision over ``k`` folds of prepared rows for every pair of settings, and the best pair's model of all rows.

    Ties go to the smaller settings. Without rows there is no model and no precision.
    """
    spark, schema = rows.sparkSession, "C double, max_iter int, mean_precision double, best boolean"
    grid = [(c, it) for c in cs for it in max_iters]
    with held(lab_ops.stratified_folds(rows, "target", k)) as folded:
        if folded.isEmpty():
            return spark.createDataFrame([(*point, None, False) for point in grid], schema), None

        def precisions(fold: int) -> dict[tuple[float, int], float]:
            held_out, found = folded.where(F.col("fold") == fold), {}
            with m.gathered(m.with_vectors(folded.where(F.col("fold") != fold)), ["fv", "label"]) as train:
                n = train.count()
                for c in cs:
                    model = None
                    for limit in sorted(max_iters):
                        # A fit that converged before its limit is the fit of every larger limit, too.
                        if model is None or model.summary.totalIterations >= model.getMaxIter():
                            model = m.logistic(c, limit, n).fit(train)
                            precision = _fold_metrics(m.scored(model, held_out, ["target"]))["precision"]
                        found[c, limit] = precision
            return found

        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            by_fold = list(pool.map(precisions, range(1, k + 1)))
        precision = {point: sum(found[point] for found in by_fold) / k for point in grid}
        best = min(grid, key=lambda point: (-precision[point], point))
        model = _train_logistic(folded, *best)
    return spark.createDataFrame([(*point, precision[point], point == best) for point in grid], schema), model


def train_growth_classifier(spark: SparkSession, data_dir: str, horizon: str = "year-ahead", threshold: str = "50%",
                            small_cap: bool = False, k: int = 5) -> DataFrame:
    """The whole training job: label, split by ticker, fit features on training rows, boosted trees,
    fold and test evaluation, and storage of the preparer and model under their key."""
    key = m.ModelKey("xgb", small_cap, horizon, threshold)
    with held(labelled_rows(spark, data_dir, key.rows_ahead, key.cut, small_cap)) as rows:
        train = rows.where("split = 'train'")
        test = rows.where("split = 'test'")
        if train.isEmpty():
            return _cv_table(spark, [], {name: None for name in METRIC_NAMES}, {"positive_rate": None})
        positive_rate = train.select(F.avg(F.col("target").cast("double"))).first()[0]
        with held(lab_ops.group_folds(train, "ticker", "target", k)) as folded:
            with ThreadPoolExecutor(max_workers=FOLD_PARALLELISM) as pool:
                futures = [pool.submit(_evaluate, folded.where(F.col("fold") != f), folded.where(F.col("fold") == f),
                                       lambda d: m.fit_pipeline(m.boosted_trees(), d)) for f in range(1, k + 1)]
                prep, model = fit_and_store(spark, data_dir, key, train, evaluated=True)
                fold_results = [x.result() for x in futures]
        test_result = _fold_metrics(m.scored(model, prep.transform(test, keep=KEYS + ["target"]), KEYS + ["target"]))
        return _cv_table(spark, fold_results, test_result, {"positive_rate": positive_rate})


def fit_and_store(spark: SparkSession, data_dir: str, key: m.ModelKey, train_raw: DataFrame, evaluated: bool = False):
    """Fit the preparer and boosted trees on the given rows and store both under the model key.

    Models of the training tickers alone (``evaluated``) lie apart from those
    that answer requests, which learn from all tickers.
    """
    prep = FeaturePreparer().fit(train_raw)
    model = m.fit_pipeline(m.boosted_trees(), prep.transform(train_raw, keep=KEYS + ["target"]))
    path = key.path(models_root(spark, data_dir) + ("/evaluated" if evaluated else ""))
    prep.save(spark, path + "/preparer")
    m.save_model(model, path + "/model")
    return prep, model


# ---- sequences ------------------------------------------------------------------------------------

def sequences(prepared: DataFrame, length: int = 4, horizon: int = 4, threshold: float = 0.5, small_cap: bool = False) -> DataFrame:
    """Every run of ``length`` consecutive feature rows per (cik, ticker), labelled ``horizon`` rows after its end.

    n rows give max(0, n − length − horizon + 1) samples; the frame never
    crosses companies, and each window partition is one company's history.
    """
    col = lab_ops.HORIZON_COLUMNS[horizon]
    w = Window.partitionBy("cik", "ticker").orderBy("date", "filed")
    future = F.lead(col, horizon).over(w)
    cond = future.isNotNull() & (future > threshold)
    if small_cap:
        cond = cond & (F.lead("small_cap", horizon).over(w) == 1)
    out = prepared.select(
        "cik", "ticker", F.col("date").alias("end_date"),
        F.collect_list("features").over(w.rowsBetween(-(length - 1), 0)).alias("seq"),
        F.row_number().over(w).alias("_pos"),
        F.lead(F.lit(1), horizon).over(w).alias("_has_future"),
        F.when(cond, 1.0).otherwise(0.0).alias("target"),
    )
    return out.where((F.col("_pos") >= length) & F.col("_has_future").isNotNull()).select(
        "cik", "ticker", "end_date", F.col("seq").alias("features"), "target"
    )


def prepared_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared panel rows, whole companies together, in partitions that stay small when sequences repeat each row."""
    panel, prep = stored_panel(spark, data_dir), full_preparer(spark, data_dir)
    keep = KEYS + ["mc_qtr_growth_pct", "mc_yr_growth_pct", "mc_2yr_growth_pct", "small_cap"]
    values = panel.count() * len(prep.output_names()) * max(m.SEQUENCE_LENGTHS)
    return prep.transform(panel.repartition(m.partitions_for(spark, values), "cik", "ticker"), keep=keep)


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of four prepared quarters per company and ticker with the year-ahead growth label."""
    return sequences(prepared_panel(spark, data_dir), 4, 4, 0.5, False)


def sequence_model(seqs: DataFrame, seed: int = 17):
    """A perceptron over the flattened sequence (the recurrent network re-aimed as a feed-forward one)."""
    flat = seqs.withColumn("features", F.flatten("features"))
    width = len(flat.select("features").first()["features"])
    est = m.perceptron(width, hidden=(32, 16), max_iter=200, seed=seed)
    return flat, est


def _sequence_run(spark: SparkSession, seqs: DataFrame, name: str, weighted: bool = False) -> DataFrame:
    """One row: the share of positive training labels, and the perceptron's metrics on the held-out tickers."""
    split = lab_ops.group_split(seqs.select("ticker"), "ticker", 0.2, 42)
    found, rate = dict.fromkeys(METRIC_NAMES), None
    with held(seqs.join(split, "ticker").withColumn("target", F.col("target").cast("int"))) as data:
        train, valid = data.where("split = 'train'"), data.where("split = 'test'")
        n, positive = train.agg(F.count("*"), F.sum("target")).first()
        if n and 0 < positive < n and not valid.isEmpty():
            rate = positive / n
            flat_train, est = sequence_model(lab_ops.replicate_by_weight(train) if weighted else train)
            model = m.fit_pipeline(est, flat_train)
            found = _fold_metrics(m.scored(model, valid.withColumn("features", F.flatten("features")), ["target"]))
    return spark.createDataFrame([(name, rate, *(found[k] for k in METRIC_NAMES))],
                                 "scenario string, positive_rate double, " + ", ".join(f"{k} double" for k in METRIC_NAMES))


def train_sequence_classifier(spark: SparkSession, data_dir: str, length: int = 4, horizon: int = 4,
                              threshold: float = 0.5, small_cap: bool = False, weighted: bool = False) -> DataFrame:
    """Growth label predicted from the last ``length`` prepared quarters, 20% of tickers held out.

    ``weighted`` applies the 0.4 / 0.6 class weights by replicating rows.
    """
    seqs = sequences(prepared_panel(spark, data_dir), length, horizon, threshold, small_cap)
    return _sequence_run(spark, seqs, f"L{length}_h{horizon}_t{int(threshold * 100)}_{'small' if small_cap else 'all'}", weighted)


def train_recurrent_classifier(spark: SparkSession, data_dir: str, length: int = 4, horizon: int = 4, threshold: float = 0.5) -> DataFrame:
    """Growth label from a recurrent state over the last quarters, beside the perceptron that sees them all at once.

    One row per model with its metrics on the held-out tickers. Without both
    classes in training, or without held-out rows, they are null.
    """
    seqs = sequences(prepared_panel(spark, data_dir), length, horizon, threshold)
    split = lab_ops.group_split(seqs.select("ticker"), "ticker", 0.2, 42)
    rows = with_recurrent_state(seqs.join(split, "ticker").withColumn("target", F.col("target").cast("int")), ["target", "split"]).persist()
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    n, positive = train.agg(F.count("*"), F.sum("target")).first()
    if n and 0 < positive < n and not test.isEmpty():
        model = m.fit_pipeline(m.logistic(c=1.0, max_iter=200, n=n), train)
        m.save_model(model, output_path(spark, data_dir, "models/recurrent"))
        found = _fold_metrics(m.scored(model, test, ["target"]))
    else:
        found = dict.fromkeys(METRIC_NAMES)
    rows.unpersist()
    recurrent = spark.createDataFrame([("recurrent", positive / n if n else None, *(found[k] for k in METRIC_NAMES))],
                                      "scenario string, positive_rate double, " + ", ".join(f"{k} double" for k in METRIC_NAMES))
    return stack([recurrent, _sequence_run(spark, seqs, "perceptron")]).withColumnRenamed("scenario", "model")


def scenario_sweep(spark: SparkSession, data_dir: str, lengths=(4, 8, 12), thresholds=(0.3, 0.5), sizes=(False, True),
                   horizons=(4,)) -> DataFrame:
    """One sequence model per scenario, with positive rate, accuracy, precision and recall."""
    with held(prepared_panel(spark, data_dir)) as prepared:

        def run(scenario: tuple[int, int, float, bool]) -> DataFrame:
            length, h, t, s = scenario
            name = f"L{length}_h{h}_t{int(t * 100)}_{'small' if s else 'all'}"
            return _sequence_run(spark, sequences(prepared, length, h, t, s), name)

        with ThreadPoolExecutor(max_workers=FOLD_PARALLELISM) as pool:
            return stack(list(pool.map(run, product(lengths, horizons, thresholds, sizes))))


# ---- median and level labels ----------------------------------------------------------------------

def median_label(spark: SparkSession, data_dir: str, col: str = "NetIncomeLoss") -> DataFrame:
    """Rows labelled by whether ``col`` exceeds the training tickers' median, for train and test rows."""
    panel = stored_panel(spark, data_dir)
    split = lab_ops.group_split(panel.select("ticker"), "ticker", 0.2, 42)
    rows = panel.join(split, "ticker")
    med = exact_quantiles(rows.where("split = 'train'").select(F.lit(0).alias("g"), col), "g", col, [0.5]).select(F.col("q").alias("cut"))
    cut = med.select(F.max("cut")).scalar()
    return rows.select(*KEYS, "split", F.col(col).alias("value"), cut.alias("median"),
                       F.when(F.col(col) > cut, 1).otherwise(0).cast("int").alias("target"))


def forward_level_label(spark: SparkSession, data_dir: str, col: str = "NetIncomeLoss", steps=(12, 24, 36)) -> DataFrame:
    """Whether the level 12, 24 or 36 rows ahead (same company and ticker) exceeds the training median.

    Rows without a value that far ahead are dropped for that horizon.
    """
    base = median_label(spark, data_dir, col)
    w = Window.partitionBy("cik", "ticker").orderBy("date", "filed")
    out = base.select(*KEYS, "split", "median", *[F.lead("value", s).over(w).alias(f"ahead_{s}") for s in steps])
    long = out.select(*KEYS, "split", "median", F.explode(F.array(*[F.struct(F.lit(s).alias("steps"), F.col(f"ahead_{s}").alias("ahead")) for s in steps])).alias("x"))
    long = long.select(*KEYS, "split", "x.steps", "x.ahead", "median").where(F.col("ahead").isNotNull())
    return long.withColumn("target", F.when(F.col("ahead") > F.col("median"), 1).otherwise(0).cast("int"))


# ---- SQL statements of the same results, for checking the jobs against DuckDB ----------------

def _feature_sql() -> str:
    from ledgerpanel.operators.features import CATEGORICAL_FEATURES
    from ledgerpanel.plans.panel import PANEL_SQL

    stats = ", ".join(
        f"(SELECT quantile_cont({c}, 0.5) FROM p) AS med_{c}" for c in NUMERIC_FEATURES
    )
    quart = ", ".join(
        f"(SELECT quantile_cont(coalesce({c}, (SELECT med_{c} FROM s)), 0.25) FROM p) AS q1_{c}, "
        f"(SELECT quantile_cont(coalesce({c}, (SELECT med_{c} FROM s)), 0.75) FROM p) AS q3_{c}"
        for c in NUMERIC_FEATURES
    )
    modes = ", ".join(
        f"(SELECT v FROM (SELECT CAST({c} AS VARCHAR) AS v, count(*) AS n FROM pq WHERE {c} IS NOT NULL GROUP BY 1) "
        f"ORDER BY n DESC, v LIMIT 1) AS mode_{c}"
        for c in CATEGORICAL_FEATURES
    )
    cats = ", ".join(
        f"(SELECT list_sort(list(DISTINCT coalesce(CAST({c} AS VARCHAR), (SELECT mode_{c} FROM md)))) FROM pq "
        f"WHERE coalesce(CAST({c} AS VARCHAR), (SELECT mode_{c} FROM md)) IS NOT NULL) AS cats_{c}"
        for c in CATEGORICAL_FEATURES
    )
    numeric = ", ".join(
        f"CASE WHEN med_{c} IS NULL THEN 0.0 ELSE (coalesce({c}, med_{c}) - med_{c}) / "
        f"CASE WHEN q3_{c} - q1_{c} = 0 THEN 1.0 ELSE q3_{c} - q1_{c} END END"
        for c in NUMERIC_FEATURES
    )
    filled = ", ".join(f"coalesce(CAST({c} AS VARCHAR), mode_{c}) AS f_{c}" for c in CATEGORICAL_FEATURES)
    blocks = " || ".join(
        f"list_transform(cats_{c}, lambda x: CASE WHEN f_{c} = x THEN 1.0 ELSE 0.0 END)" for c in CATEGORICAL_FEATURES
    )
    return f"""
WITH p AS ({PANEL_SQL}),
pq AS (SELECT *, split_part(quarter, '-', 2) AS qtr FROM p),
s AS (SELECT {stats}),
q AS (SELECT {quart}),
md AS (SELECT {modes}),
ct AS (SELECT {cats}),
r AS (SELECT pq.*, s.*, q.*, md.*, ct.*, {filled} FROM pq, s, q, md, ct)
SELECT cik, ticker, date, filed, mc_yr_growth_pct, CAST([{numeric}] AS DOUBLE[]) || {blocks} AS features FROM r
"""


_PREPARED_SQL = _feature_sql()

FEATURE_PREPARER_SQL = f"SELECT cik, ticker, date, filed, features FROM ({_PREPARED_SQL})"

TRAINING_SEQUENCES_SQL = f"""
WITH f AS ({_PREPARED_SQL}),
w AS (
    SELECT cik, ticker, date AS end_date, list(features) OVER run AS seq, row_number() OVER ent AS pos,
           lead(mc_yr_growth_pct, 4) OVER ent AS fut, lead(1, 4) OVER ent AS has_future
    FROM f
    WINDOW run AS (PARTITION BY cik, ticker ORDER BY date, filed ROWS BETWEEN 3 PRECEDING AND CURRENT ROW),
           ent AS (PARTITION BY cik, ticker ORDER BY date, filed)
)
SELECT cik, ticker, end_date, seq AS features,
       CASE WHEN fut IS NOT NULL AND fut > 0.5 THEN 1.0 ELSE 0.0 END AS target
FROM w WHERE pos >= 4 AND has_future IS NOT NULL
"""

# Brute-force nearest neighbours over every (test, training) pair: a statement of the result for checking,
# not a plan to run at scale.
KNN_CLASSIFY_SQL = f"""
WITH f AS ({_PREPARED_SQL}),
l AS (
    SELECT *, lead(mc_yr_growth_pct, 4) OVER (PARTITION BY cik, ticker ORDER BY date, filed) AS fwd FROM f
),
lab AS (
    SELECT cik, ticker, date, filed, features, CAST(CASE WHEN fwd > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS target
    FROM l WHERE fwd IS NOT NULL
),
t AS (SELECT DISTINCT ticker FROM f WHERE ticker IS NOT NULL),
sp AS (
    SELECT ticker, CASE WHEN row_number() OVER (ORDER BY substr(md5('42|' || ticker), 1, 13)) <= ceil(0.2 * count(*) OVER ())
                        THEN 'test' ELSE 'train' END AS split
    FROM t
),
rows AS (SELECT lab.*, sp.split FROM lab JOIN sp USING (ticker)),
pairs AS (
    SELECT q.cik, q.ticker, q.date, q.filed, q.target, x.target AS t_target,
           row_number() OVER (PARTITION BY q.cik, q.ticker, q.date, q.filed
                              ORDER BY list_distance(q.features, x.features), x.cik, x.ticker, x.date, x.filed) AS rk
    FROM rows q JOIN rows x ON q.split = 'test' AND x.split = 'train'
)
SELECT cik, ticker, date, filed, any_value(target) AS target, avg(t_target) AS probability,
       CAST(CASE WHEN avg(t_target) > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS prediction
FROM pairs WHERE rk <= 5 GROUP BY cik, ticker, date, filed
"""
