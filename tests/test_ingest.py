"""Filing dumps taken in in any order give the facts of one batch run. Damaged lines and landing orders are made up for the tests."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerpanel.operators import filings as ops
from ledgerpanel.plans import filings
from ledgerpanel.schemas import INPUT_SCHEMAS
from ledgerpanel.sources import files
from ledgerpanel.sources.versioned import Change, VersionedStore
from ledgerpanel.streaming import ingest
from tests.conftest import assert_same_rows

KINDS = list(files.DUMP_KINDS.values())


def _pieces(data_dir, folder, parts=2):
    """Each table in several files, not landed yet: (name, table)."""
    out = []
    for kind in KINDS:
        table = pq.read_table(os.path.join(data_dir, f"{kind}.parquet"))
        step = -(-table.num_rows // parts)
        out += [(os.path.join(folder, f"{kind}_{i}.parquet"), table.slice(i * step, step)) for i in range(parts)]
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_of_arrival_gives_the_facts_of_one_run(spark, test_data_dir, tmp_path, seed):
    data_dir = os.path.join(test_data_dir, "sf0.001")
    (tmp_path / "in").mkdir()
    pieces = _pieces(data_dir, str(tmp_path / "in"))
    random.Random(seed).shuffle(pieces)
    sources = {kind: f"{tmp_path}/in/{kind}_*.parquet" for kind in KINDS}
    for kind in KINDS:  # a stream needs its columns, not its rows, from the start
        pq.write_table(pq.read_schema(os.path.join(data_dir, f"{kind}.parquet")).empty_table(), tmp_path / "in" / f"{kind}_none.parquet")
    for start in range(0, len(pieces), 3):  # each call is a stop and a restart
        for name, table in pieces[start:start + 3]:
            pq.write_table(table, name)
        store = ingest.ingest(spark, sources, str(tmp_path / "store"), str(tmp_path / "checkpoints"))
    assert_same_rows(store.read("facts").select(*ops.FACT_COLUMNS), filings.INGEST_FILING_FACTS_SQL, data_dir)
    pq.write_table(pieces[0][1], pieces[0][0].replace(".parquet", "_again.parquet"))  # delivered twice
    again = ingest.ingest(spark, sources, str(tmp_path / "store"), str(tmp_path / "checkpoints"))
    assert_same_rows(again.read("facts").select(*ops.FACT_COLUMNS), filings.INGEST_FILING_FACTS_SQL, data_dir)


def test_facts_left_stale_by_a_stop_are_built_at_the_next_start(spark, test_data_dir, tmp_path):
    data_dir = os.path.join(test_data_dir, "sf0.001")
    store = ingest.open_store(spark, str(tmp_path / "store"))
    for kind in KINDS:
        ingest.land(store, kind, spark.read.schema(INPUT_SCHEMAS[kind]).parquet(f"{data_dir}/{kind}.parquet"), 0)
    assert store.read("facts").isEmpty()
    ingest.land(store, "filing_sub", spark.createDataFrame([], INPUT_SCHEMAS["filing_sub"]), 0)  # a repeated batch
    ingest.ingest(spark, {}, str(tmp_path / "store"), str(tmp_path / "checkpoints"))
    assert_same_rows(store.read("facts").select(*ops.FACT_COLUMNS), filings.INGEST_FILING_FACTS_SQL, data_dir)


def test_late_rows_rewrite_only_their_quarter(spark, tmp_path):
    def rows(kind, *values):
        return spark.createDataFrame([tuple(v.get(f.name) for f in INPUT_SCHEMAS[kind]) for v in values], INPUT_SCHEMAS[kind])

    store = ingest.open_store(spark, str(tmp_path / "store"))
    filed = {"a": 20200210, "b": 20200510}
    number = {"tag": "Assets", "version": "v", "ddate": 1, "qtrs": 0, "uom": "USD", "value": 5.0}
    line = {"tag": "Assets", "version": "v", "stmt": "BS", "report": 2, "line": 1, "inpth": 0, "negating": 0}
    ingest.land(store, "filing_num", rows("filing_num", *[{"adsh": a} | number for a in filed]), 0)
    ingest.land(store, "filing_pre", rows("filing_pre", {"adsh": "a"} | line, {"adsh": "b"} | line), 0)
    assert ingest.settle(store) == []  # nothing can be placed yet
    ingest.land(store, "filing_sub", rows("filing_sub", *[{"adsh": a, "form": "10-K", "period": 1, "filed": f} for a, f in filed.items()]), 0)
    assert ingest.settle(store) == ["2020Q1", "2020Q2"] and store.read("facts").isEmpty()
    ingest.land(store, "filing_tag", rows("filing_tag", {"tag": "Assets", "version": "v", "custom": 0}), 0)
    assert ingest.settle(store) == ["2020Q1", "2020Q2"] and store.read("facts").count() == 2
    before = store.partitions("facts")
    ingest.land(store, "filing_pre", rows("filing_pre", {"adsh": "b"} | line | {"line": 7}), 1)
    assert ingest.settle(store) == ["2020Q2"] and store.read("facts").count() == 3
    after = store.partitions("facts")
    assert [n for n in after if after[n] != before[n]] == ["stmt=BS/filed_quarter=2020Q2"]


def test_dump_lines_that_cannot_be_read_are_set_aside(spark, tmp_path):
    folder = tmp_path / "2020q1"
    folder.mkdir()
    (folder / "num.txt").write_text(
        "adsh\ttag\tversion\tddate\tqtrs\tuom\tvalue\textra\r\n"
        "a\tT\tv\t20200331\t0\tUSD\t1.5\tx\r\n"
        "a\tT\tv\t20200331\t0\tUSD\n"
        "a\tT\tv\tsoon\t0\tUSD\t2\t\n"
        "\tT\tv\t20200331\t0\tUSD\t2\t\n"
        "\n"
        "b\t\\eé\\t\"q\\\\n\\n\tv\t20200331\t0\tUSD\t\t\n")
    (folder / "sub.txt").write_text("no header here\na\tb\n")
    rows, damaged = files.parse_dump_lines(files.dump_lines(spark.read, f"{tmp_path}/*/num.txt"), "filing_num")
    assert sorted((r.adsh, r.tag, r.value, r.coreg) for r in rows.collect()) == [("a", "T", 1.5, None), ("b", 'é\t"q\\n\n', None, None)]
    assert sorted(r.reason for r in damaged.collect()) == ["adsh is missing", "ddate is not a number", "wrong number of fields"]
    rows, damaged = files.parse_dump_lines(files.dump_lines(spark.read, f"{tmp_path}/*/sub.txt"), "filing_sub")
    assert rows.isEmpty() and {r.reason for r in damaged.collect()} == {"no header line"} and damaged.count() == 2


def test_store_shows_a_change_whole_and_only_after_its_commit(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path / "s"), {"t": "v int, p string"}, {"t": ["p"]})
    assert store.read("t").isEmpty()
    store.replace("t", spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "v int, p string"))
    pending = store.write("t", spark.createDataFrame([(4, "a")], "v int, p string"))
    assert sorted(r.v for r in store.read("t").collect()) == [1, 2, 3]
    assert [r.v for r in store.read_folders("t", pending).collect()] == [4]
    store.commit(Change(added={"t": pending}, notes={"n": 7}))
    assert sorted(r.v for r in store.read("t", ["p=a"]).collect()) == [1, 4] and store.notes() == {"n": 7}
    store.replace("t", store.read("t").where(F.lit(False)), ["p=a"])
    assert sorted(r.v for r in store.read("t").collect()) == [2, 3]
