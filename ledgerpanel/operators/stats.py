"""Exact order statistics, modes and similar summaries without single-task groups.

``percentile`` buffers every value of a group in one task, which does not
survive a group holding a large share of the data. Exact quantiles here
count each distinct value first, so a value that fills most of a column
travels as one row, and then sort only the distinct values: they are
range-partitioned by (group, value), and a small table of row totals per
partition turns the running counts into ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _partition_offsets(pieces: DataFrame) -> DataFrame:
    """Per (pid, g) with ``cnt`` rows: how many rows of the group lie in earlier partitions, and in all."""
    w = Window.partitionBy("g").orderBy("pid")
    return pieces.withColumns({
        "before": F.coalesce(F.sum("cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "n": F.sum("cnt").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
    }).drop("cnt")


def ranked_values(df: DataFrame, group: str, value: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Non-null values with their 0-based rank within the group (ties in any order).

    Output: (g, v, *keep, rank, n) where n is the group's non-null count.
    Use it where every row needs a rank of its own; for quantiles,
    :func:`value_ranks` sorts far fewer rows.
    """
    vals = df.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v"), *keep).where(F.col("v").isNotNull())
    srt = vals.orderBy("g", "v").select(
        "g", "v", *keep, F.spark_partition_id().alias("pid"), F.monotonically_increasing_id().alias("mid")
    )
    # The ids must come from one evaluation: a re-run could split partitions
    # differently. A reliable checkpoint (in the cluster's checkpoint folder)
    # fixes them and also survives a lost executor.
    srt = srt.checkpoint(eager=True)
    pieces = _partition_offsets(srt.groupBy("pid", "g").agg(F.count(F.lit(1)).alias("cnt"), F.min("mid").alias("mid0")))
    return srt.join(pieces, ["pid", "g"]).select(
        "g", "v", *keep, (F.col("before") + F.col("mid") - F.col("mid0")).alias("rank"), "n"
    )


def value_ranks(df: DataFrame, group: str, value: str) -> DataFrame:
    """Distinct non-null values with the ranks they cover: (g, v, cnt, start, n).

    In the sorted group, ``v`` stands at the 0-based ranks ``start`` to
    ``start + cnt - 1``; ``n`` is the group's non-null count.
    """
    vals = df.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    counts = vals.groupBy("g", "v").agg(F.count(F.lit(1)).alias("cnt"))
    # Partition ids must come from one evaluation, as in ranked_values.
    srt = counts.orderBy("g", "v").withColumn("pid", F.spark_partition_id()).checkpoint(eager=True)
    pieces = _partition_offsets(srt.groupBy("pid", "g").agg(F.sum("cnt").alias("cnt")))
    inside = F.sum("cnt").over(Window.partitionBy("pid", "g").orderBy("v").rowsBetween(Window.unboundedPreceding, 0))
    return srt.withColumn("upto", inside).join(pieces, ["pid", "g"]).select(
        "g", "v", "cnt", (F.col("before") + F.col("upto") - F.col("cnt")).alias("start"), "n"
    )


def _quantile(start: Column, total: Column, p: float, gap: Column | None = None) -> Column:
    """Aggregate over value ranks: the ``p`` quantile, interpolated between its two neighbouring ranks.

    ``gap`` is the value at ranks that no row covers.
    """
    pos = (total - 1) * F.lit(float(p))

    def value_at(rank: Column) -> Column:
        found = F.max(F.when((start <= rank) & (rank < start + F.col("cnt")), F.col("v")))
        return found if gap is None else F.coalesce(found, F.max(gap))

    low, high = value_at(F.floor(pos)), value_at(F.ceil(pos))
    return low + (high - low) * F.max(pos - F.floor(pos))


def stable_hash(*cols, seed: int = 0):
    """A 52-bit hash of the columns and a seed, exact as a double; the same in any engine with md5."""
    text = F.concat_ws("|", F.lit(str(seed)), *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("double")


def exact_quantiles(df: DataFrame, group: str, value: str, probs: list[float]) -> DataFrame:
    """Quantiles with linear interpolation between order statistics, per group.

    Output: (g, p, q), one row per group with values and requested ``p``.
    """
    wide = value_ranks(df, group, value).groupBy("g").agg(
        *[_quantile(F.col("start"), F.col("n"), p).alias(f"q{i}") for i, p in enumerate(probs)]
    )
    pairs = F.array(*[F.struct(F.lit(float(p)).alias("p"), F.col(f"q{i}").alias("q")) for i, p in enumerate(probs)])
    return wide.select("g", F.explode(pairs).alias("pq")).select("g", "pq.p", "pq.q")


def wide_quantiles(df: DataFrame, cols: list[str], probs: list[float]) -> DataFrame:
    """Exact quantiles of several columns at once: one row per (column, p)."""
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("double").alias("x")) for c in cols])).alias("s")).select("s.c", "s.x")
    return exact_quantiles(long, "c", "x", probs).withColumnRenamed("g", "column")


def modes(df: DataFrame, cols: list[str]) -> DataFrame:
    """Most frequent non-null value of each column, smallest on ties: (column, value, freq)."""
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("x")) for c in cols])).alias("s")).select("s.c", "s.x")
    counts = long.where(F.col("x").isNotNull()).groupBy("c", "x").count()
    best = counts.groupBy("c").agg(F.min(F.struct((-F.col("count")).alias("neg"), F.col("x"))).alias("b"))
    return best.select(F.col("c").alias("column"), F.col("b.x").alias("value"), (-F.col("b.neg")).alias("freq"))


def median_and_imputed_quantiles(long: DataFrame, total: int, probs: list[float]) -> dict[str, dict]:
    """Per column (group ``c`` of a long (c, x) frame): the median of the non-null values, and
    quantiles of the column after its nulls are filled with that median - from one sort.

    Filling adds ``total - n`` copies of the median, which move every larger
    value up by as many ranks; the ranks left uncovered hold the median. One
    row per column reaches the driver.
    """
    ranks = value_ranks(long.select(F.col("c").cast("string").alias("c"), "x"), "c", "x")
    medians = ranks.groupBy("g").agg(_quantile(F.col("start"), F.col("n"), 0.5).alias("median"))
    start = F.col("start") + F.when(F.col("v") > F.col("median"), F.lit(total) - F.col("n")).otherwise(F.lit(0))
    rows = ranks.join(medians, "g").groupBy("g").agg(
        F.max("median").alias("median"),
        *[_quantile(start, F.lit(total), p, gap=F.col("median")).alias(f"q{i}") for i, p in enumerate(probs)],
    ).collect()
    return {r["g"]: {"median": r["median"], **{p: r[f"q{i}"] for i, p in enumerate(probs)}} for r in rows}


#: Size of a quantile sketch: ranks are off by about 0.3% of the count.
SKETCH_SIZE = 1_000


def summarise_values(df: DataFrame, group: str, cols: list[str]) -> DataFrame:
    """Per group and column: ``measure, n, sketch`` of its values that are neither null nor NaN; always all columns.

    A sketch has a bounded size and can be merged with others, so a summary
    stands for its rows for good.
    """
    def usable(c: str) -> Column:
        return F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))

    wide = df.groupBy(group).agg(*[e for c in cols for e in (
        F.count(usable(c)).alias(f"n_{c}"), F.kll_sketch_agg_double(usable(c), SKETCH_SIZE).alias(f"s_{c}"))])
    return wide.select(group, F.explode(F.array(*[F.struct(
        F.lit(c).alias("measure"), F.col(f"n_{c}").alias("n"), F.col(f"s_{c}").alias("sketch")) for c in cols])).alias("x")).select("x.*", group)


def known_quantiles(summaries: DataFrame, group: str, probs: list[float]) -> DataFrame:
    """Per group and measure: ``n`` and approximate quantiles ``q`` of all values of this and earlier groups; null without any.

    Groups are ordered by name. Every group meets the summaries up to its
    own, so there must be few of them, as there are quarters.
    """
    at = summaries.select(F.col(group).alias("until")).distinct()
    merged = summaries.join(at, F.col(group) <= F.col("until")).groupBy("until", "measure").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    q = F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", F.array(*[F.lit(p) for p in probs])))
    return merged.select(F.col("until").alias(group), "measure", "n", q.alias("q"))
