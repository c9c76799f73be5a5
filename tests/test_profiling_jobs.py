"""Profiling and accounting-check jobs agree with their SQL statements."""

from __future__ import annotations

import os

import pytest

from ledgerpanel.plans import profiling
from tests.conftest import assert_same_rows

NAMES = [
    "missing_profile", "duplicate_count", "distinct_counts", "describe_prices", "box_stats", "cap_histogram",
    "form_value_counts", "max_share_stddev", "rows_at_max", "validate_balance_sheet", "complete_asset_identity",
    "repair_tax_sign", "build_statement_extracts",
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, test_data_dir, scale, name):
    data_dir = os.path.join(test_data_dir, scale)
    job = getattr(profiling, name)
    assert_same_rows(job(spark, data_dir), getattr(profiling, f"{name.upper()}_SQL"), data_dir, rel=1e-6)


def test_exact_quantiles_match_linear_interpolation(spark):
    from ledgerpanel.operators.stats import exact_quantiles

    df = spark.createDataFrame([("a", float(x)) for x in [1, 2, 4, 100]] + [("b", 5.0)], "g string, v double")
    out = {(r["g"], r["p"]): r["q"] for r in exact_quantiles(df.repartition(3), "g", "v", [0.25, 0.5, 0.75]).collect()}
    assert out[("a", 0.25)] == pytest.approx(1.75)
    assert out[("a", 0.5)] == pytest.approx(3.0)
    assert out[("a", 0.75)] == pytest.approx(28.0)
    assert out[("b", 0.5)] == 5.0


def test_quantiles_of_a_column_that_is_mostly_zeros(spark):
    import numpy as np

    from ledgerpanel.operators.stats import exact_quantiles, value_ranks

    values = [0.0] * 900 + [float(x) for x in range(-20, 80)]
    df = spark.createDataFrame([("a", v) for v in values] + [("a", None)] * 50, "c string, x double").repartition(5)
    ranks = value_ranks(df, "c", "x")
    assert ranks.where("v = 0").collect()[0]["cnt"] == 901
    probs = [0.01, 0.25, 0.5, 0.75, 0.97]
    got = {r["p"]: r["q"] for r in exact_quantiles(df, "c", "x", probs).collect()}
    assert [got[p] for p in probs] == pytest.approx(list(np.quantile(values, probs)))


@pytest.mark.parametrize("values,nulls", [([1.0, 2.0, 4.0, 100.0], 3), ([5.0], 4), ([3.0, 3.0, 9.0], 2), ([1.0, 2.0], 0)])
def test_quantiles_after_filling_nulls_with_the_median(spark, values, nulls):
    import numpy as np

    from ledgerpanel.operators.stats import median_and_imputed_quantiles

    df = spark.createDataFrame([("a", v) for v in values] + [("a", None)] * nulls, "c string, x double")
    got = median_and_imputed_quantiles(df, len(values) + nulls, [0.1, 0.25, 0.75])["a"]
    filled = values + [float(np.median(values))] * nulls
    assert got["median"] == np.median(values)
    assert [got[p] for p in (0.1, 0.25, 0.75)] == pytest.approx(list(np.quantile(filled, [0.1, 0.25, 0.75])))
