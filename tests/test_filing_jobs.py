"""The filing-fact jobs agree with their SQL statements on the small and the odd tables."""

from __future__ import annotations

import glob
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerpanel.plans import filings
from ledgerpanel.plans.common import tables
from ledgerpanel.sources import fact_store
from ledgerpanel.streaming.ingest import start_ingest
from tests.conftest import assert_same_rows

CASES = [
    ("clean_presentation", filings.clean_presentation, filings.CLEAN_PRESENTATION_SQL),
    ("clean_tags", filings.clean_tags, filings.CLEAN_TAGS_SQL),
    ("clean_numbers", filings.clean_numbers, filings.CLEAN_NUMBERS_SQL),
    ("flow_facts", filings.flow_facts, filings.FLOW_FACTS_SQL),
    ("frequent_tags", filings.frequent_tags, filings.FREQUENT_TAGS_SQL),
    ("pivot_income_facts", filings.pivot_income_facts, filings.PIVOT_INCOME_FACTS_SQL),
    ("merge_equity_synonyms", filings.merge_equity_synonyms, filings.MERGE_EQUITY_SYNONYMS_SQL),
    ("total_or_parts_sga", filings.total_or_parts_sga, filings.TOTAL_OR_PARTS_SGA_SQL),
    ("dedupe_facts", filings.dedupe_facts, filings.DEDUPE_FACTS_SQL),
    ("normalize_signs", filings.normalize_signs, filings.NORMALIZE_SIGNS_SQL),
    ("spread_closing_cash", filings.spread_closing_cash, filings.SPREAD_CLOSING_CASH_SQL),
    ("ingest_filing_facts", filings.ingest_filing_facts, filings.INGEST_FILING_FACTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, test_data_dir, scale, name, job, sql):
    data_dir = os.path.join(test_data_dir, scale)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_frequent_tags_with_low_threshold(spark, test_data_dir):
    data_dir = os.path.join(test_data_dir, "sf0.001")
    sql = filings.FREQUENT_TAGS_SQL.replace("100000", "50")
    assert_same_rows(filings.frequent_tags(spark, data_dir, min_count=50), sql, data_dir)


def test_ingest_rerun_of_one_quarter_keeps_other_quarters(spark, test_data_dir):
    data_dir = os.path.join(test_data_dir, "sf0.001")
    full = filings.ingest_filing_facts(spark, data_dir)
    before = full.count()
    quarter = full.select(filings.ops.filing_quarter("filed").alias("q")).first()["q"]
    path = filings.output_path(spark, data_dir, "facts/versioned")
    files = set(glob.glob(f"{path}/facts/**/*.parquet", recursive=True))
    again = filings.ingest_filing_facts(spark, data_dir, quarters=[quarter])
    assert again.count() == before
    written = set(glob.glob(f"{path}/facts/**/*.parquet", recursive=True)) - files
    assert written and all(f"filed_quarter={quarter}/" in f for f in written)
    only = filings.load_statement_facts(spark, path, ["BS"], [quarter])
    assert 0 < only.count() == again.where((F.col("stmt") == "BS") & (filings.ops.filing_quarter("filed") == quarter)).count()


def test_changed_input_files_lead_to_new_stored_facts(spark, test_data_dir, tmp_path):
    folder = str(tmp_path / "tables")
    shutil.copytree(os.path.join(test_data_dir, "sf0.001"), folder)
    before = filings.stored_facts(spark, folder, ["BS", "IS", "CF"]).count()
    num = pq.read_table(os.path.join(folder, "filing_num.parquet"))
    os.chmod(folder, 0o755)
    os.chmod(os.path.join(folder, "filing_num.parquet"), 0o644)
    pq.write_table(num.slice(0, num.num_rows // 2), os.path.join(folder, "filing_num.parquet"))
    assert 0 < filings.stored_facts(spark, folder, ["BS", "IS", "CF"]).count() < before


def test_rewriting_a_quarter_removes_statements_it_no_longer_has(spark, test_data_dir, tmp_path):
    data_dir = os.path.join(test_data_dir, "sf0.001")
    t = tables(spark, data_dir)
    facts = filings.ops.statement_facts(t.filing_sub, t.filing_pre, t.filing_tag, t.filing_num).persist()
    store = str(tmp_path / "facts")
    fact_store.write_facts(facts, store)
    quarter = facts.select(filings.ops.filing_quarter("filed").alias("q")).first()["q"]
    in_quarter = filings.ops.filing_quarter("filed") == quarter
    fact_store.write_facts(facts.where(in_quarter & (F.col("stmt") != "BS")), store, [quarter])
    kept = fact_store.read_facts(spark, store)
    assert kept.where((F.col("filed_quarter") == quarter) & (F.col("stmt") == "BS")).count() == 0
    assert kept.count() == facts.where(~in_quarter | (F.col("stmt") != "BS")).count()


def test_running_stream_takes_in_files_that_arrive_later(spark, test_data_dir, tmp_path):
    data_dir = os.path.join(test_data_dir, "sf0.001")
    landing = tmp_path / "landing"
    landing.mkdir()
    num = pq.read_table(os.path.join(data_dir, "filing_num.parquet"))
    half = num.num_rows // 2
    pq.write_table(num.slice(0, half), landing / "filing_num_1.parquet")
    sources = {k: os.path.join(data_dir, f"{k}*.parquet") for k in ("filing_sub", "filing_pre", "filing_tag")}
    store = str(tmp_path / "facts")
    queries = start_ingest(spark, sources | {"filing_num": str(landing / "filing_num*.parquet")}, store, str(tmp_path / "checkpoint"),
                           interval="1 second")
    try:
        for query in queries:
            query.processAllAvailable()
        first = fact_store.read_facts(spark, store).count()
        pq.write_table(num.slice(half), landing / "filing_num_2.parquet")
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    whole = fact_store.read_facts(spark, store).select(*filings.ops.FACT_COLUMNS)
    assert 0 < first < whole.count()
    assert_same_rows(whole, filings.INGEST_FILING_FACTS_SQL, data_dir)


def test_reported_statements_have_rows(spark, test_data_dir):
    data_dir = os.path.join(test_data_dir, "sf0.001")
    out = {r["stmt"]: r for r in filings.build_reported_statements(spark, data_dir).collect()}
    assert set(out) == {"IS", "EQ", "BS", "CF"}
    assert out["BS"]["rows"] > 0 and out["BS"]["measures"] > 0


def test_stream_ingest_matches_batch_ingest(spark, test_data_dir):
    data_dir = os.path.join(test_data_dir, "sf0.001")
    streamed = filings.stream_ingest_filing_facts(spark, data_dir)
    assert_same_rows(streamed, filings.INGEST_FILING_FACTS_SQL, data_dir)
    again = filings.stream_ingest_filing_facts(spark, data_dir)
    assert again.count() == streamed.count()
