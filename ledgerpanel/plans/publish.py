"""Publish finished tables in Spark's catalog, where any query finds them by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerpanel.operators.panel import serving_table
from ledgerpanel.plans.panel import financials_frame, macro_frame, market_caps_frame, stored_panel
from ledgerpanel.session import work_dir
from ledgerpanel.sources import sinks


def publish(rows: DataFrame, name: str, truncate: bool = True) -> DataFrame:
    """Make ``rows`` the contents of the catalog view ``name``, or add them to it, and return it.

    The rows are written first; then the view is replaced in one step. A run
    that fails before leaves the old contents. The name must not belong to a
    table.
    """
    spark = rows.sparkSession
    path = work_dir(spark, f"published/{name}")
    sinks.write_table(rows, path, "overwrite" if truncate else "append")
    columns = ", ".join(f"`{c.replace('`', '``')}`" for c in rows.columns)
    parts = [f"SELECT {columns} FROM parquet.`{p.replace('`', '``')}`" for p in sinks.current_segments(spark, path)]
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS {' UNION ALL '.join(parts)}")
    return spark.table(name)


def publish_named_tables(spark: SparkSession, data_dir: str, truncate: bool = True) -> DataFrame:
    """Publish financials, macro, market_caps, panel and serving; one row for each with its rows and columns as read back by name."""
    panel = stored_panel(spark, data_dir)
    found = []
    for name, rows in (("financials", financials_frame(spark, data_dir)), ("macro", macro_frame(spark, data_dir)),
                       ("market_caps", market_caps_frame(spark, data_dir)), ("panel", panel), ("serving", serving_table(panel))):
        table = publish(rows, name, truncate)
        found.append((name, table.count(), len(table.columns)))
    return spark.createDataFrame(found, "table_name string, rows bigint, columns int")
