"""Jobs that take in landed CSV and JSON files and keep the rows that they cannot read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerpanel.operators.macro import build_macro
from ledgerpanel.operators.market import build_market_caps
from ledgerpanel.plans.common import output_path
from ledgerpanel.sources import files, sinks


def ingest_macro_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Month-end macro indicators from the JSON payload files of a folder, written and read back."""
    obs, damaged = files.parse_macro_payloads(spark, folder)
    sinks.write_table(damaged, output_path(spark, folder, "damaged"))
    return sinks.write_and_read(build_macro(obs), output_path(spark, folder, "macro"))


def ingest_cap_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly market caps with growth and size flags from the wide cap sheet's CSV files, written and read back."""
    sheet, damaged = files.parse_cap_sheet(spark, folder)
    sinks.write_table(damaged, output_path(spark, folder, "damaged"))
    return sinks.write_and_read(build_market_caps(sheet), output_path(spark, folder, "market_caps"))


def damaged_rows(spark: SparkSession, folder: str) -> DataFrame:
    """``file, line, reason`` of what the last ingest of ``folder`` set aside."""
    return sinks.read_table(spark, output_path(spark, folder, "damaged"))
