"""The stored statement facts: one partition for each statement and filing quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerpanel.operators.filings import FACT_COLUMNS, filing_quarter
from ledgerpanel.sources.versioned import VersionedStore

FACT_SCHEMA = (
    "adsh string, cik bigint, form string, fy int, fp string, filed int, report int, line int, tag string, "
    "version string, ddate int, qtrs int, uom string, value double, negating int, stmt string, filed_quarter string"
)
FACT_KEYS = ["stmt", "filed_quarter"]


def _store(spark: SparkSession, path: str) -> VersionedStore:
    return VersionedStore(spark, path, {"facts": FACT_SCHEMA}, {"facts": FACT_KEYS})


def fact_partitions(store: VersionedStore, quarters: list[str] | None) -> list[str]:
    """The names of the stored partitions of these filing quarters, of all if None."""
    names = store.partitions("facts")
    return [n for n in names if quarters is None or n.rpartition("=")[2] in quarters]


def write_facts(facts: DataFrame, path: str, quarters: list[str] | None = None) -> None:
    """Replace the stored facts of ``quarters`` (all quarters if None) with ``facts``, in one step.

    Only these quarters are written. A statement that a quarter no longer has goes.
    """
    store = _store(facts.sparkSession, path)
    store.replace("facts", facts.withColumn("filed_quarter", filing_quarter("filed")), fact_partitions(store, quarters))


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    """The stored facts; filters on ``stmt`` and ``filed_quarter`` skip whole folders."""
    return _store(spark, path).read("facts").select(*FACT_COLUMNS, "filed_quarter")
