"""Landed market-data vendor responses: company profiles and market-cap histories.

The vendor's HTTP responses are landed as rows (payload id, ticker,
endpoint, fetch time, status, JSON body). These readers parse the bodies
with Spark's JSON functions, so parsing runs in the executors next to the
data and never goes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, StringType, StructField, StructType

PROFILE = "profile"
CAP_HISTORY = "historical-market-capitalization"

_PROFILE_ITEM = StructType(
    [
        StructField("symbol", StringType()),
        StructField("companyName", StringType()),
        StructField("marketCap", DoubleType()),
        StructField("sharesOutstanding", DoubleType()),
        StructField("isActivelyTrading", BooleanType()),
        StructField("currency", StringType()),
    ]
)
_CAP_ITEM = StructType([StructField("date", StringType()), StructField("marketCap", DoubleType())])
_CAP_WRAPPED = StructType([StructField("symbol", StringType()), StructField("historical", ArrayType(_CAP_ITEM))])


def _ok(payloads: DataFrame, endpoint: str) -> DataFrame:
    return payloads.where(
        (F.col("endpoint") == endpoint) & (F.col("status") == 200) & F.col("body").isNotNull()
    )


def invalid_json(payloads: DataFrame) -> DataFrame:
    """Payloads whose body is present but is not valid JSON, with a reason, for quarantine."""
    return payloads.where(F.col("body").isNotNull() & F.try_parse_json("body").isNull()).select(
        "payload_id", "ticker", "endpoint", "fetched_at", "status", "body", F.lit("invalid_json").alias("reason")
    )


def company_profiles(payloads: DataFrame) -> DataFrame:
    """One row per profile object: ticker, market cap (USD), shares, active flag.

    Rows with both cap and shares missing are dropped; an empty array gives
    no rows; refetches stay separate rows.
    """
    ok = _ok(payloads, PROFILE).where(F.try_parse_json("body").isNotNull())
    items = ok.select(
        "payload_id", "fetched_at", F.explode(F.from_json("body", ArrayType(_PROFILE_ITEM))).alias("p")
    )
    out = items.select(
        "payload_id",
        F.col("p.symbol").alias("ticker"),
        F.col("p.marketCap").alias("market_cap"),
        F.col("p.sharesOutstanding").cast("bigint").alias("shares_outstanding"),
        F.col("p.isActivelyTrading").alias("active"),
        "fetched_at",
    )
    return out.na.drop("all", subset=["market_cap", "shares_outstanding"])


def cap_history(payloads: DataFrame) -> DataFrame:
    """One row per history element of either shape: a bare list or one under ``historical``.

    '[]', '{}' or a body without an array give no rows; an unparsable date
    gives a null date.
    """
    ok = _ok(payloads, CAP_HISTORY).where(F.try_parse_json("body").isNotNull())
    body = F.ltrim(F.col("body"))
    items = F.when(body.startswith("["), F.from_json("body", ArrayType(_CAP_ITEM))).when(
        body.startswith("{"), F.from_json("body", _CAP_WRAPPED).getField("historical")
    )
    exploded = ok.select("payload_id", "ticker", "fetched_at", F.explode(items).alias("h"))
    return exploded.select(
        "payload_id",
        "ticker",
        F.try_to_date(F.col("h.date"), "yyyy-MM-dd").alias("date"),
        F.col("h.marketCap").alias("market_cap"),
        "fetched_at",
    )
