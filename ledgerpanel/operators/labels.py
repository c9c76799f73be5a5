"""Growth labels, train/test splits, folds and class weights over the panel.

Every window is partitioned by company (and ticker): a company's history is
bounded by the number of quarters, so no window partition can grow with the
data. Exact-size splits and balanced folds rank rows by a seeded hash with a
distributed sort, never with a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerpanel.operators.stats import ranked_values, stable_hash

# Horizon in rows -> trailing growth column that measures it.
HORIZON_COLUMNS = {1: "mc_qtr_growth_pct", 4: "mc_yr_growth_pct", 8: "mc_2yr_growth_pct"}
HORIZON_NAMES = {"qtr": "mc_qtr_growth_pct", "yr": "mc_yr_growth_pct", "2yr": "mc_2yr_growth_pct"}
ENTITY = ("cik", "ticker")
TIME = ("date", "filed")


def entity_window(by=ENTITY, order=TIME) -> Window:
    return Window.partitionBy(*by).orderBy(*order)


def forward_growth(panel: DataFrame, horizon: int = 4, threshold: float = 0.5, small_cap: bool = False) -> DataFrame:
    """Panel rows with ``forward_growth`` (growth ``horizon`` rows later) and ``target``.

    Rows without a future value are dropped, so no label crosses companies.
    With ``small_cap`` the row must also be a small cap today.
    """
    if horizon not in HORIZON_COLUMNS:
        raise ValueError(f"horizon must be one of {sorted(HORIZON_COLUMNS)}, not {horizon!r}")
    fwd = F.lead(HORIZON_COLUMNS[horizon], horizon).over(entity_window())
    out = panel.withColumn("forward_growth", fwd).where(F.col("forward_growth").isNotNull())
    cond = F.col("forward_growth") > threshold
    if small_cap:
        cond = cond & (F.col("small_cap") == 1)
    return out.withColumn("target", F.when(cond, 1).otherwise(0).cast("int"))


def threshold_label(panel: DataFrame, col: str = "mc_yr_growth_pct", threshold: float = 0.5, small_cap: bool = True, regression: bool = False) -> DataFrame:
    """Same-row label: growth above the threshold (and small cap); missing growth gives 0."""
    cond = F.col(col).isNotNull() & (F.col(col) > threshold)
    if small_cap:
        cond = cond & (F.col("small_cap") == 1)
    target = F.col(col) if regression else F.when(cond, 1).otherwise(0).cast("int")
    return panel.withColumns({"growth": F.col(col), "target": target})


def label_grid(panel: DataFrame, thresholds=(30, 50), sizes=("all", "small")) -> DataFrame:
    """The (label, ticker, quarter) hits of every horizon × threshold × size label."""
    hits = []
    for h, col in HORIZON_NAMES.items():
        for t in thresholds:
            for size in sizes:
                cond = F.col(col).isNotNull() & (F.col(col) > t / 100.0)
                if size == "small":
                    cond = cond & (F.col("small_cap") == 1)
                hits.append(F.when(cond, F.lit(f"{h}_{t}_{size}")))
    labelled = panel.select("ticker", "quarter", F.explode(F.array(*hits)).alias("label"))
    return labelled.where(F.col("label").isNotNull()).select("label", "ticker", "quarter").distinct()


def group_split(keys: DataFrame, key: str = "ticker", test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Each key wholly in 'train' or 'test'; exactly ceil(test_size × n) keys are 'test'.

    Keys are ordered by a seeded hash, so the choice depends only on the
    seed and the key set, never on partitioning or row order.
    """
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    hashed = distinct.select(key, F.lit(0).alias("_g"), stable_hash(key, seed=seed).alias("_h"))
    ranked = ranked_values(hashed, "_g", "_h", keep=(key,))
    test_n = F.ceil(F.col("n") * F.lit(test_size))
    return ranked.select(key, F.when(F.col("rank") < test_n, "test").otherwise("train").alias("split"))


def chronological_split(dated: DataFrame, order: str = "date", frac: float = 0.8) -> DataFrame:
    """First floor(frac × n) rows in date order are 'train', the rest 'test'.

    Meant for a cross-section already reduced to one row per date, whose
    size is bounded by the calendar.
    """
    n = dated.select(F.count(F.lit(1))).scalar()
    pos = F.row_number().over(Window.orderBy(order))
    return dated.select(order, F.when(pos <= F.floor(n * F.lit(frac)), "train").otherwise("test").alias("split"))


def expanding_folds(series: DataFrame, entity: str = "cik", order: str = "date", k: int = 5) -> DataFrame:
    """Per entity, k expanding-window folds: train on all earlier rows, test the next block.

    With n rows and b = floor(n / (k + 1)), fold f tests positions
    n - (k + 1 - f) b + 1 .. n - (k - f) b and trains on everything before.
    """
    w = Window.partitionBy(entity).orderBy(order)
    pos = F.row_number().over(w)
    n = F.count(F.lit(1)).over(Window.partitionBy(entity))
    rows = series.select(entity, order, pos.alias("_pos"), n.alias("_n")).withColumn("_b", F.floor(F.col("_n") / (k + 1)))
    rows = rows.where(F.col("_b") > 0).withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(k))))
    train_end = F.col("_n") - (k + 1 - F.col("fold")) * F.col("_b")
    test_end = F.col("_n") - (k - F.col("fold")) * F.col("_b")
    role = F.when(F.col("_pos") <= train_end, "train").when(F.col("_pos") <= test_end, "test")
    return rows.select(entity, F.col("fold").cast("int"), order, role.alias("role")).where(F.col("role").isNotNull())


def stratified_folds(rows: DataFrame, label: str = "target", k: int = 5, keys=("cik", "ticker", "date", "filed"), seed: int = 7) -> DataFrame:
    """Assign each row a fold 1..k so that, per class, fold sizes differ by at most one.

    Rows are ranked within their class by a seeded hash of their keys and
    dealt round-robin, which is repeatable for the same data.
    """
    h = rows.select("*", stable_hash(*keys, seed=seed).alias("_h"))
    ranked = ranked_values(h, label, "_h", keep=tuple(c for c in rows.columns if c != label))
    return ranked.withColumnRenamed("g", label).withColumn("fold", (F.col("rank") % k + 1).cast("int")).drop("v", "rank", "n")


def group_folds(rows: DataFrame, group: str = "ticker", label: str = "target", k: int = 5, seed: int = 11) -> DataFrame:
    """Folds that keep each group together, balancing groups by their majority class.

    Groups are ranked within their majority class by a seeded hash and dealt
    round-robin, so each class's groups spread evenly over the folds.
    """
    per = rows.groupBy(group).agg(F.avg(label).alias("_rate"))
    per = per.select(group, F.when(F.col("_rate") >= 0.5, 1).otherwise(0).alias("_cls"), stable_hash(group, seed=seed).alias("_h"))
    ranked = ranked_values(per, "_cls", "_h", keep=(group,))
    folds = ranked.select(group, (F.col("rank") % k + 1).cast("int").alias("fold"))
    return rows.join(folds, group, "inner")


def class_weights(labelled: DataFrame, label: str = "target", shares=(0.4, 0.6)) -> DataFrame:
    """Weight per class = share / class rows × n / 2, with the positive rate."""
    n = labelled.select(F.count(F.lit(1))).scalar()
    pos = labelled.select(F.count_if(F.col(label) == 1)).scalar()
    counts = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    share = F.when(F.col(label) == 0, F.lit(shares[0])).otherwise(F.lit(shares[1]))
    return counts.select(
        F.col(label).cast("int").alias(label), "rows",
        (share / F.col("rows") * n / 2).alias("weight"),
        (pos / n).cast("double").alias("positive_rate"),
    )



def with_class_weights(rows: DataFrame, label: str = "target", shares=(0.4, 0.6), column: str = "weight") -> DataFrame:
    """Attach each row's class weight (see :func:`class_weights`).

    The weight table has one row per class, a bound fixed by the label, so it
    is broadcast.
    """
    weights = class_weights(rows, label, shares).select(label, F.col("weight").alias(column))
    return rows.join(F.broadcast(weights), label, "left")


def replicate_by_weight(rows: DataFrame, label: str = "target", shares=(0.4, 0.6)) -> DataFrame:
    """Class weighting for learners without a weight column: each row repeated in proportion to its
    class weight (the lighter class once), deterministically."""
    weighted = with_class_weights(rows, label, shares, "_w")
    lightest = weighted.select(F.min("_w")).scalar()
    copies = F.greatest(F.lit(1), F.round(F.col("_w") / lightest).cast("int"))
    return weighted.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), copies))).drop("_w", "_copy")
