"""Readers for the landed input tables, each with a declared schema."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from ledgerpanel.schemas import INPUT_SCHEMAS, cap_sheet_schema

CAP_COLUMN = re.compile(r"^cap_(\d{4})_(\d{2})_(\d{2})$")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed Parquet table under ``base`` with its declared schema."""
    if name == "cap_sheet":
        return read_cap_sheet(spark, table_path(base, name))
    schema = INPUT_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(base, name))


def cap_quarter_columns(names: list[str]) -> list[str]:
    """The ``cap_yyyy_MM_dd`` columns of a wide cap sheet, in date order."""
    return sorted((n for n in names if CAP_COLUMN.match(n)), key=lambda n: CAP_COLUMN.match(n).groups())


def read_cap_sheet(spark: SparkSession, path: str) -> DataFrame:
    """The wide market-cap sheet: ``cik``, ``ticker`` and one column per quarter end.

    The quarter columns are discovered from the file footer (metadata only)
    and bound as doubles.
    """
    names = spark.read.parquet(path).columns
    quarters = cap_quarter_columns(names)
    df = spark.read.schema(cap_sheet_schema(quarters)).parquet(path)
    return df.select("cik", "ticker", *quarters)


class Tables:
    """Lazy access to the landed tables of one folder: ``Tables(spark, base).filing_num``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row de-duplication (nulls equal nulls)."""
    return df.distinct()
