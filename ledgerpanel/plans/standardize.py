"""Statement standardization jobs and the audit of the rules they applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpanel.operators import standardize as ops
from ledgerpanel.operators.cleaning import stack
from ledgerpanel.plans.common import output_path, tables
from ledgerpanel.plans.filings import stored_facts
from ledgerpanel.sources import sinks


def standardize_statement(spark: SparkSession, data_dir: str, stmt: str) -> DataFrame:
    """Standardize one statement and store its result, rule counts and validation overview."""
    spec = ops.SPECS[stmt]
    t = tables(spark, data_dir)
    result = ops.standardize(stored_facts(spark, data_dir, spec.reads), t.filing_sub, spec)
    base = output_path(spark, data_dir, f"standardized/{stmt}")
    stored = sinks.write_and_read(result, base + "/result")
    counts = stored.select(F.explode("rules").alias("rule")).groupBy("rule").agg(F.count(F.lit(1)).alias("firings"))
    sinks.write_table(counts, base + "/rule_counts")
    sinks.write_table(ops.validation_overview(stored, list(spec.checks)), base + "/validation")
    return stored


def standardize_balance_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 standard balance-sheet measures per filing, with rule log and validation categories."""
    return standardize_statement(spark, data_dir, "BS")


def standardize_income_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 12 standard income measures per filing and period length, with rule log and validation."""
    return standardize_statement(spark, data_dir, "IS")


def standardize_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 11 standard and 22 detail cash-flow measures per filing and period length, with rule log and validation."""
    return standardize_statement(spark, data_dir, "CF")


def rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firings per rule and the distribution of firings per filing, for all three statements.

    Rows with ``view`` 'rule' give a rule's firings, the share of rows it
    fired on and what the rule does; rows with ``view`` 'per_row' give how many statement rows had
    ``key`` rules fire.
    """
    parts = []
    t = tables(spark, data_dir)
    for stmt, spec in ops.SPECS.items():
        fired = ops.standardize(stored_facts(spark, data_dir, spec.reads), t.filing_sub, spec).select("adsh", "qtrs", "rules")
        res = sinks.write_and_read(fired, output_path(spark, data_dir, f"fired_rules/{stmt}"))
        n = res.select(F.count(F.lit(1))).scalar()
        per_rule = res.select(F.explode("rules").alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(per_rule.select(F.lit(stmt).alias("stmt"), F.lit("rule").alias("view"), "key", "rows", (F.col("rows") / n).alias("share")))
        dist = res.groupBy(F.size("rules").cast("string").alias("key")).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(dist.select(F.lit(stmt).alias("stmt"), F.lit("per_row").alias("view"), "key", "rows", (F.col("rows") / n).alias("share")))
    out = stack(parts)
    texts = {rule.name: ops.describe_rule(rule) for spec in ops.SPECS.values() for rule in (*spec.rules, *spec.final)}
    described = F.create_map(*[F.lit(x) for pair in texts.items() for x in pair])
    return out.withColumn("description", F.when(F.col("view") == "rule", described[F.col("key")]))


def load_standardized(spark: SparkSession, data_dir: str, stmt: str) -> dict[str, DataFrame]:
    """The stored members of one statement's standardization: result, rule counts, validation overview."""
    base = output_path(spark, data_dir, f"standardized/{stmt}")
    return {name: sinks.read_table(spark, f"{base}/{name}") for name in ("result", "rule_counts", "validation")}


# Cash-flow detail items summed into the extended extract's proceeds and payments.
PROCEEDS_ITEMS = [c for c in ops.CF_ITEMS if c.startswith("Proceeds")]
PAYMENTS_ITEMS = [c for c in ops.CF_ITEMS if c.startswith(("Payments", "Repayments"))]


def cash_flow_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where cash came from and went: the 21 detail items per filing and period."""
    return ops.cash_flow_details(tables(spark, data_dir).filing_num)


def extended_cash_flow(spark: SparkSession, data_dir: str, min_filings: int = 16) -> DataFrame:
    """Year-to-date standardized cash flows with Proceeds and Payments totals, for companies with enough filings.

    Proceeds and Payments sum their detail items with missing items as 0;
    companies need at least ``min_filings`` rows. The window counting a
    company's rows is bounded by its number of filings.
    """
    from pyspark.sql import Window

    from ledgerpanel.functions.scalars import is_ytd

    cf = standardize_statement(spark, data_dir, "CF").where(is_ytd())
    def total(items):
        return sum((F.coalesce(F.col(c), F.lit(0.0)) for c in items), F.lit(0.0))

    out = cf.withColumns({"Proceeds": total(PROCEEDS_ITEMS), "Payments": total(PAYMENTS_ITEMS)})
    counted = out.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("cik")))
    return counted.where(F.col("_n") >= min_filings).drop("_n", "rules")
