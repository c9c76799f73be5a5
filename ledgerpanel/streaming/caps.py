"""A current daily market-cap table kept up to date while vendor payloads keep arriving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpanel.functions.scalars import month_label, normalize_ticker
from ledgerpanel.schemas import INPUT_SCHEMAS
from ledgerpanel.sources import vendor

ENTRY_SCHEMA = (
    "payload_id bigint, ticker string, date date, market_cap double, fetched_at timestamp_ntz, batch bigint, month string"
)
DAILY_SCHEMA = "ticker string, date date, market_cap double, fetched_at timestamp_ntz, month string"


def cap_entries(payloads: DataFrame) -> DataFrame:
    """The usable day values of history payloads, with the month they are filed under."""
    entries = vendor.cap_history(payloads).where(F.col("date").isNotNull() & F.col("market_cap").isNotNull())
    return entries.withColumns({"ticker": normalize_ticker("ticker"), "month": month_label("date")})


def latest_caps(entries: DataFrame) -> DataFrame:
    """Per ticker and day the value of the newest payload; ties go to the larger payload id, then the larger value."""
    newest = F.max(F.struct("fetched_at", "payload_id", "market_cap")).alias("n")
    return entries.groupBy("ticker", "date", "month").agg(newest).select(
        "ticker", "date", "n.market_cap", "n.fetched_at", "month"
    )


def _replace_partitions(df: DataFrame, path: str, *by: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def start_cap_stream(spark: SparkSession, payload_glob: str, root: str, available_now: bool = True,
                     interval: str = "1 minute"):
    """Start the stream over landed payload files; returns the StreamingQuery.

    Under ``root``, ``entries`` keeps every day value by batch, ``daily`` the
    current table by month and ``quarantine`` the payloads that are not valid
    JSON. A batch adds its entries and rebuilds the months they touch, so a
    replayed batch or payload changes nothing.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        _replace_partitions(vendor.invalid_json(batch).withColumn("batch", F.lit(batch_id)), f"{root}/quarantine", "batch")
        _replace_partitions(cap_entries(batch).withColumn("batch", F.lit(batch_id)), f"{root}/entries", "batch", "month")
        stored = session.read.schema(ENTRY_SCHEMA).parquet(f"{root}/entries")
        # The calendar bounds this list.
        months = [r[0] for r in stored.where(F.col("batch") == batch_id).select("month").distinct().collect()]
        _replace_partitions(latest_caps(stored.where(F.col("month").isin(months))), f"{root}/daily", "month")

    stream = spark.readStream.schema(INPUT_SCHEMAS["vendor_payloads"]).parquet(payload_glob)
    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def daily_caps(spark: SparkSession, root: str) -> DataFrame:
    """The current table: one market cap per ticker and day."""
    return spark.read.schema(DAILY_SCHEMA).parquet(f"{root}/daily").drop("month")
