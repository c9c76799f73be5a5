"""Generic reshaping helpers: conform to a schema, shape columns, de-duplicate, stack, sort and slice."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """The declared columns, in order, each cast to its declared type (absent ones as nulls)."""
    cols = []
    for f in schema.fields:
        src = F.col(f.name) if f.name in df.columns else F.lit(None)
        cols.append(src.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def shape_columns(df: DataFrame, keep: list[str] | None = None, drop: list[str] | None = None,
                  rename: dict[str, str] | None = None) -> DataFrame:
    """Keep (in the given order), drop (absent names ignored) and rename columns."""
    out = df.select(*keep) if keep else df
    if drop:
        out = out.drop(*[c for c in drop if c in out.columns])
    if rename:
        out = out.withColumnsRenamed({k: v for k, v in rename.items() if k in out.columns})
    return out


def first_per_key(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """The first row per key in an explicit order (ties must be broken by ``order``)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def drop_sparse_rows(df: DataFrame, cols: list[str], limit: int = 20) -> DataFrame:
    """Keep rows with fewer than ``limit`` missing values among ``cols``."""
    missing = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("int") for c in cols], F.lit(0))
    return df.where(missing < limit)


def stack(frames: list[DataFrame]) -> DataFrame:
    """Append frames by column name, keeping duplicates; missing columns become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def sort_order(keys: list[str], ascending: list[bool] | None = None) -> list[Column]:
    """Sort expressions for several keys, nulls last whichever way a key goes."""
    return [F.col(k).asc_nulls_last() if up else F.col(k).desc_nulls_last() for k, up in zip(keys, ascending or [True] * len(keys))]


def slice_rows(df: DataFrame, order: list[Column | str], offset: int = 0, n: int | None = None) -> DataFrame:
    """Rows ``offset`` .. ``offset + n`` in the given order (head, tail or a positional slice); meant for final output only."""
    out = df.orderBy(*order).offset(offset)
    return out.limit(n) if n is not None else out
