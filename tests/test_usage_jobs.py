"""Tag usage, restated figures, the panel from raw facts, published tables and quartiles as known."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerpanel.plans import panel, publish, quartiles, usage
from ledgerpanel.sources import sinks
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [(usage.official_tag_usage, usage.OFFICIAL_TAG_USAGE_SQL),
                                      (usage.find_restated_figures, usage.RESTATED_FIGURES_SQL)])
def test_job_matches_sql(spark, test_data_dir, scale, job, sql):
    data_dir = os.path.join(test_data_dir, scale)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_panel_from_raw_facts(spark, test_data_dir):
    data_dir = os.path.join(test_data_dir, "sf0.01")
    out = usage.raw_filings_to_panel(spark, data_dir).toPandas()
    assert list(out.columns) == usage.RAW_PANEL_SCHEMA.names and len(out) and not out.duplicated(["adsh", "ticker"]).any()
    assert (out.groupby(["cik", out.date.map(lambda d: d.year)]).size() == 4).all() and (out.groupby("cik").size() >= 12).all()
    both = np.isfinite(out.Assets) & np.isfinite(out.Liabilities) & np.isfinite(out.Equity)
    assert both.any() and out[usage.CASH[:-1]].notna().all().all()


def test_published_tables_are_found_by_name(spark, test_data_dir):
    data_dir = os.path.join(test_data_dir, "sf0.001")
    first = {r.table_name: (r.rows, r["columns"]) for r in publish.publish_named_tables(spark, data_dir).collect()}
    assert first["serving"][1] == 52 and first["macro"][0] == panel.macro_frame(spark, data_dir).count()
    assert {r.table_name: (r.rows, r["columns"]) for r in publish.publish_named_tables(spark, data_dir).collect()} == first
    publish.publish(spark.table("macro").limit(3), "macro", truncate=False)
    assert spark.sql("SELECT * FROM macro").count() == first["macro"][0] + 3
    with pytest.raises(Exception):
        publish.publish(spark.range(3).select(F.raise_error(F.lit("made-up failure")).alias("x")), "macro")
    assert spark.table("macro").count() == first["macro"][0] + 3


def test_quartiles_use_no_later_quarter(spark, test_data_dir, tmp_path):
    data_dir = os.path.join(test_data_dir, "sf0.01")
    rows = panel.financials_frame(spark, data_dir).toPandas()
    out = quartiles.quartiles_as_known(spark, data_dir).collect()
    assert len(out) == rows.quarter.nunique() * 38

    def check(r):
        known = rows.loc[rows.quarter <= r.quarter, r.measure].dropna().to_numpy()
        assert r.n == len(known)
        for p, value in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            if not r.n:
                assert value is None
                continue
            assert value in known and (known < value).sum() <= (p + 0.01) * r.n and (known <= value).sum() >= (p - 0.01) * r.n

    for r in out:
        check(r)
    financials = panel.financials_frame(spark, data_dir)
    quarters = sorted(rows.quarter.unique())[:3]
    for q in quarters:
        store = quartiles.add_quarters(financials, str(tmp_path / "s"), [q])
    assert sorted(store.partitions("summaries")) == [f"quarter={q}" for q in quarters]


def test_interrupted_write_is_not_visible(spark, tmp_path):
    path = str(tmp_path / "t")
    sinks.write_table(spark.range(2), path)
    sinks.write_table(spark.range(5), path)
    assert sinks.read_table(spark, path).count() == 5 and len(sinks.current_segments(spark, path)) == 1
