"""Data profiling and accounting checks: nulls, duplicates, counts, distributions, identities."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerpanel.functions.scalars import industry_group, is_ytd
from ledgerpanel.operators.stats import exact_quantiles, wide_quantiles


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def missing_profile(df: DataFrame) -> DataFrame:
    """Null count and share per column, plus '*' for rows with any null; one scan."""
    cols = df.columns
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    wide = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(cols)],
        F.count_if(any_null).alias("n_any"),
    )
    pairs = [F.struct(F.lit(c).alias("column"), F.col(f"n_{i}").alias("nulls")) for i, c in enumerate(cols)]
    pairs.append(F.struct(F.lit("*").alias("column"), F.col("n_any").alias("nulls")))
    out = wide.select("_total", F.explode(F.array(*pairs)).alias("p")).select("p.column", "p.nulls", "_total")
    return out.select("column", F.col("nulls").cast("bigint"), F.try_divide(F.col("nulls"), F.col("_total")).cast("double").alias("share"))


def duplicate_count(name: str, df: DataFrame) -> DataFrame:
    """Total rows, distinct rows (nulls equal) and repeated rows of one table."""
    distinct = df.distinct().select(F.count(F.lit(1))).scalar()
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table"), "rows", distinct.alias("distinct_rows"), (F.col("rows") - distinct).alias("repeated")
    )


def distinct_counts(sub: DataFrame, num: DataFrame, caps: DataFrame) -> DataFrame:
    """Distinct companies, industry groups, filings, tags and company-ticker pairs."""
    s = sub.agg(
        F.count_distinct("cik").alias("companies"),
        F.count_distinct(industry_group("sic")).alias("industry_groups"),
        F.count_distinct("adsh").alias("filings"),
    )
    tags = num.select(F.count_distinct("tag")).scalar()
    pairs_n = caps.select(F.count_distinct("cik", "ticker")).scalar()
    wide = s.select("*", tags.alias("tags"), pairs_n.alias("ticker_pairs"))
    names = ["companies", "industry_groups", "filings", "tags", "ticker_pairs"]
    pairs = [F.struct(F.lit(n).alias("measure"), F.col(n).cast("bigint").alias("value")) for n in names]
    return wide.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")


def describe(df: DataFrame, numeric: list[str], text: list[str]) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles, max per numeric column; unique, top, freq per text column."""
    stats = df.agg(
        *[F.count(c).alias(f"{c}__count") for c in numeric + text],
        *[F.avg(c).alias(f"{c}__mean") for c in numeric],
        *[F.stddev_samp(c).alias(f"{c}__std") for c in numeric],
        *[F.min(c).cast("double").alias(f"{c}__min") for c in numeric],
        *[F.max(c).cast("double").alias(f"{c}__max") for c in numeric],
        *[F.count_distinct(c).alias(f"{c}__unique") for c in text],
    )
    q = wide_quantiles(df, numeric, [0.25, 0.5, 0.75]).groupBy("column").agg(
        *[F.max(F.when(F.col("p") == p, F.col("q"))).alias(n) for p, n in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))]
    )
    top = (
        df.select(*[F.col(c).alias(c) for c in text])
        .select(F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("x")) for c in text])).alias("s"))
        .select("s.c", "s.x")
        .where(F.col("x").isNotNull())
        .groupBy("c", "x")
        .count()
        .groupBy("c")
        .agg(F.min(F.struct((-F.col("count")).alias("neg"), F.col("x"))).alias("b"))
        .select(F.col("c").alias("column"), F.col("b.x").alias("top"), (-F.col("b.neg")).alias("freq"))
    )
    rows = []
    for c in numeric:
        rows.append(
            F.struct(
                F.lit(c).alias("column"), F.col(f"{c}__count").alias("count"), F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__std").alias("std"), F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"),
                F.lit(None).cast("bigint").alias("unique"),
            )
        )
    for c in text:
        rows.append(
            F.struct(
                F.lit(c).alias("column"), F.col(f"{c}__count").alias("count"), F.lit(None).cast("double").alias("mean"),
                F.lit(None).cast("double").alias("std"), F.lit(None).cast("double").alias("min"),
                F.lit(None).cast("double").alias("max"), F.col(f"{c}__unique").alias("unique"),
            )
        )
    base = stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    out = base.join(q, "column", "left").join(top, "column", "left")
    return out.select(
        "column", F.col("count").cast("bigint"), "mean", "std", "min", "q25", "q50", "q75", "max",
        F.col("unique").cast("bigint"), "top", F.col("freq").cast("bigint"),
    )


def box_stats(df: DataFrame, measures: list[str]) -> DataFrame:
    """Exact quartiles, 1.5 IQR whiskers and outlier counts per measure."""
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("x")) for m in measures])).alias("s")
    ).select("s.measure", "s.x")
    q = exact_quantiles(long, "measure", "x", [0.25, 0.5, 0.75]).groupBy(F.col("g").alias("measure")).agg(
        *[F.max(F.when(F.col("p") == p, F.col("q"))).alias(n) for p, n in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))]
    )
    q = q.withColumns({"low": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")), "high": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))})
    names = df.sparkSession.createDataFrame([(m,) for m in measures], "measure string")
    bounds = names.join(q, "measure", "left")
    # One row per measure: a size fixed by the measure list, safe to broadcast.
    flagged = long.join(F.broadcast(bounds.select("measure", "low", "high")), "measure")
    outliers = flagged.groupBy("measure").agg(F.count_if((F.col("x") < F.col("low")) | (F.col("x") > F.col("high"))).alias("outliers"))
    return bounds.join(outliers, "measure", "left").select(
        "measure", "q1", "median", "q3", "low", "high", F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers")
    )


def histogram(values: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width bins over [min, max]; the maximum falls in the last bin; empty bins count 0."""
    lo = values.select(F.min(col)).scalar()
    hi = values.select(F.max(col)).scalar()
    w = (hi - lo) / F.lit(bins)
    binned = values.where(F.col(col).isNotNull()).select(
        F.when(hi == lo, F.lit(1)).otherwise(F.least(F.floor((F.col(col) - lo) / w) + 1, F.lit(bins))).cast("int").alias("bin")
    )
    counts = binned.groupBy("bin").count()
    grid = values.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(counts, "bin", "left")
    lower = lo + (F.col("bin") - 1) * w
    return out.select(
        "bin", lower.alias("lower"), (lower + w).alias("upper"), F.coalesce("count", F.lit(0)).cast("bigint").alias("rows")
    )


def max_group_stddev(facts: DataFrame, key: str, value: str) -> DataFrame:
    """Largest per-key sample deviation, the number of keys with one, and the key holding it."""
    per = facts.groupBy(key).agg(F.stddev_samp(value).alias("sd")).where(F.col("sd").isNotNull() & ~F.isnan("sd"))
    return per.agg(
        F.count(F.lit(1)).alias("companies"),
        F.max("sd").alias("max_stddev"),
        F.min_by(key, F.struct((-F.col("sd")).alias("neg"), F.col(key))).alias(key),
    )


def rows_at_max(df: DataFrame, col: str) -> DataFrame:
    """All rows tied for the largest value of ``col`` (the maximum is a scalar subquery)."""
    return df.where(F.col(col) == df.select(F.max(col)).scalar())


# Balance-sheet identities: name -> (lhs, [rhs terms]).
BALANCE_CHECKS = {
    "current_split": ("Assets", ["AssetsCurrent", "AssetsNoncurrent"]),
    "liability_split": ("Liabilities", ["LiabilitiesCurrent", "LiabilitiesNoncurrent"]),
    "balance": ("LiabilitiesAndEquity", ["Liabilities", "Equity"]),
    "totals": ("Assets", ["LiabilitiesAndEquity"]),
}


def error_category(lhs, rhs, exact: float = 0.0) -> F.Column:
    """0 exact (relative error 0 or below ``exact``), 1 under 1%, 5 under 5%, 10 under 10%, 99 otherwise; null if a term is null or lhs is 0."""
    e = F.abs(lhs - rhs) / F.abs(lhs)
    return (
        F.when(lhs.isNull() | rhs.isNull() | (lhs == 0), F.lit(None))
        .when((e == 0) | (e < exact), 0).when(e < 0.01, 1).when(e < 0.05, 5).when(e < 0.10, 10).otherwise(99)
        .cast("int")
    )


def validate_identities(df: DataFrame, checks: dict = BALANCE_CHECKS, exact: float = 0.0) -> DataFrame:
    """Error category per identity per row, and the count and share per (check, category)."""
    cats = []
    for name, (lhs, terms) in checks.items():
        rhs = reduce(lambda a, b: a + b, [F.col(t) for t in terms])
        cats.append(F.struct(F.lit(name).alias("check"), error_category(F.col(lhs), rhs, exact).alias("category")))
    long = df.select(F.explode(F.array(*cats)).alias("c")).select("c.check", "c.category")
    counts = long.groupBy("check", "category").agg(F.count(F.lit(1)).alias("rows"))
    totals = long.groupBy("check").agg(F.count(F.lit(1)).alias("_n"))
    return counts.join(totals, "check").select("check", "category", "rows", (F.col("rows") / F.col("_n")).alias("share"))


def complete_identity(df: DataFrame, total: str, a: str, b: str) -> DataFrame:
    """For total = a + b, derive the single missing term from the other two (original values)."""
    t, x, y = F.col(total), F.col(a), F.col(b)
    return df.withColumns({"_t": F.coalesce(t, x + y), "_a": F.coalesce(x, t - y), "_b": F.coalesce(y, t - x)})


def repair_sign(df: DataFrame, base: str, term: str, result: str) -> F.Column:
    """The term flipped when base + term = result exactly and base - term does not."""
    p, t, r = F.col(base), F.col(term), F.col(result)
    return F.when(p.isNotNull() & t.isNotNull() & r.isNotNull() & (p + t == r) & (p - t != r), -t).otherwise(t)


def complete_case_extract(df: DataFrame, measures: list[str], ytd: bool) -> DataFrame:
    """Repeated rows removed, year-to-date rows for flows, rows with every measure present."""
    out = df.distinct()
    if ytd:
        out = out.where(is_ytd())
    return out.na.drop("any", subset=measures)
