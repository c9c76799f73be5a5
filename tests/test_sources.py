"""Round trips: landed tables written as CSV, TSV dumps, per-ticker files and JSON payloads read back equal."""

from __future__ import annotations

import json
import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from ledgerpanel.plans import landed
from ledgerpanel.schemas import INPUT_SCHEMAS
from ledgerpanel.sources import files
from ledgerpanel.sources.tables import read_table


def _same(a, b, cols):
    def key(r):
        return tuple((x is None, str(x)) for x in r)

    left = sorted([tuple(r[c] for c in cols) for r in a.collect()], key=key)
    right = sorted([tuple(r[c] for c in cols) for r in b.collect()], key=key)
    assert left == right


def test_csv_with_saved_index_round_trip(spark, test_data_dir):
    data_dir = os.path.join(test_data_dir, "odd")
    bs = read_table(spark, data_dir, "std_balance")
    out = tempfile.mkdtemp(prefix="rt-csv-")
    pdf = bs.toPandas()
    pdf.to_csv(os.path.join(out, "balance.csv"), index=True)
    back = files.read_table(spark, os.path.join(out, "balance.csv"), INPUT_SCHEMAS["std_balance"], drop_index=True)
    _same(back, bs, bs.columns)


def test_filing_dumps_stack_quarterly_folders(spark, test_data_dir):
    data_dir = os.path.join(test_data_dir, "sf0.001")
    num = read_table(spark, data_dir, "filing_num")
    pdf = num.toPandas()
    root = tempfile.mkdtemp(prefix="rt-dumps-")
    for i, part in enumerate((pdf.iloc[::2], pdf.iloc[1::2])):
        folder = os.path.join(root, f"2020q{i + 1}")
        os.makedirs(folder)
        part.to_csv(os.path.join(folder, "num.txt"), sep="\t", index=False)
    back = files.read_filing_dumps(spark, root, "num")
    assert {r["batch"] for r in back.select("batch").distinct().collect()} == {"2020q1", "2020q2"}
    _same(back, num, num.columns)


def test_price_files_take_ticker_from_file_name(spark, test_data_dir):
    data_dir = os.path.join(test_data_dir, "sf0.001")
    bars = read_table(spark, data_dir, "price_bars").where(F.col("ticker") == F.upper(F.trim("ticker")))
    pdf = bars.toPandas()
    folder = tempfile.mkdtemp(prefix="rt-prices-")
    for ticker, g in pdf.groupby("ticker"):
        frame = pd.DataFrame({"Date": g["bar_time"], "Open": g["close"], "High": g["close"], "Low": g["close"],
                              "Close": g["close"], "Volume": g["volume"]})
        frame.to_csv(os.path.join(folder, f"{ticker}.csv"), index=False)
    open(os.path.join(folder, "EMPTY.csv"), "w").close()
    back = files.read_price_files(spark, folder)
    _same(back, bars, ["ticker", "bar_time", "close", "volume"])


def test_price_files_use_headers_that_were_read_before(spark, tmp_path):
    # Made-up files of two tickers, of which one header is handed over.
    for name in ("A", "B"):
        (tmp_path / f"{name}.csv").write_text("Date,Close\n2020-01-02,1.5\n")
    headers = files.price_file_headers(spark, str(tmp_path)).where("file LIKE '%A.csv'")
    assert [r.ticker for r in files.read_price_files(spark, str(tmp_path), headers=headers).collect()] == ["A"]
    assert files.skipped_price_files(spark, str(tmp_path), headers=headers).isEmpty()


def test_price_files_with_differing_headers(spark, tmp_path):
    # Made-up price files.
    (tmp_path / "AAA.0.csv").write_text("Date,Open,High,Low,Close,Volume\n2024-01-02,1,1,1,5.5,100\n2024-01-03,1,1,1,,7\n")
    (tmp_path / "BBB.csv").write_text("Volume,Close,Date\n20,3.0,2024-01-02\n")
    (tmp_path / "CCC.csv").write_text("Date,Adj Close,Close\n2024-01-02,9.0,4.0\n2024-01-02,9.0,4.0\n")
    (tmp_path / "DDD.csv").write_text("Date,Adj Close,Volume\n2024-01-02,9.0,4\n")
    got = sorted((tuple(r) for r in files.read_price_files(spark, str(tmp_path)).collect()), key=str)
    assert got == [("AAA", "2024-01-02", 5.5, 100), ("AAA", "2024-01-03", None, 7), ("BBB", "2024-01-02", 3.0, 20),
                   ("CCC", "2024-01-02", 4.0, None), ("CCC", "2024-01-02", 4.0, None)]
    (tmp_path / "E+E 1.csv").write_text("Day,Volume\n")
    skipped = {tuple(r) for r in files.skipped_price_files(spark, str(tmp_path)).collect()}
    assert skipped == {("DDD.csv", "Close"), ("E+E 1.csv", "Date"), ("E+E 1.csv", "Close")}


def test_macro_payloads_flatten(spark, test_data_dir):
    data_dir = os.path.join(test_data_dir, "sf0.001")
    obs = read_table(spark, data_dir, "macro_obs")
    folder = tempfile.mkdtemp(prefix="rt-macro-")
    for series, g in obs.toPandas().groupby("series_id"):
        payload = {"observations": g.drop(columns=["series_id"]).rename(columns={"obs_date": "date"}).to_dict("records")}
        with open(os.path.join(folder, f"{series}.json"), "w") as fh:
            json.dump(payload, fh)
    back = files.read_macro_observations(spark, folder)
    _same(back, obs, ["series_id", "obs_date", "value", "realtime_start", "realtime_end"])


def test_damaged_table_rows_are_set_aside(spark, tmp_path):
    # Made-up sheets, the second with deliberately damaged rows.
    header = "cik,ticker,note,cap_2020_03_31,cap_2019_12_31\n"
    (tmp_path / "a.csv").write_text(header + '1,"A,B",x,5.5,\n2,B,,NaN,7\n')
    (tmp_path / "b.csv").write_text(header + "3.0,C,,1,2\n4,D\n5,E,,1,2,3\n6,F,,n/a,1\n,G,,1e3,1\n")
    rows, damaged = files.parse_cap_sheet(spark, str(tmp_path))
    assert rows.columns == ["cik", "ticker", "cap_2019_12_31", "cap_2020_03_31"]
    assert sorted(map(tuple, rows.collect()), key=lambda r: r[1]) == [
        (1, "A,B", None, 5.5), (2, "B", 7.0, None), (3, "C", 2.0, 1.0), (None, "G", 1.0, 1000.0)]
    assert rows.select("ticker").count() == 4  # whichever columns are used
    got = {(r.file.rsplit("/", 1)[1], r.line, r.reason) for r in damaged.collect()}
    assert got == {("b.csv", "4,D", "wrong number of fields"), ("b.csv", "5,E,,1,2,3", "wrong number of fields"),
                   ("b.csv", "6,F,,n/a,1", "cap_2020_03_31 is not of type double")}


def test_damaged_payloads_are_set_aside(spark, tmp_path):
    # Made-up payloads, all but the first deliberately damaged.
    good = {"date": "2020-01-01", "value": "1.5", "realtime_start": "2020-02-01", "realtime_end": "9999-12-31"}
    (tmp_path / "POLICY_RATE.2020.json").write_text(json.dumps({"observations": [good]}, indent=1))
    (tmp_path / "GDP.json").write_text(json.dumps({"observations": [good, {"value": "2"}]}))
    (tmp_path / "CUT.json").write_text(json.dumps({"observations": [good]})[:-9])
    (tmp_path / "ERROR.json").write_text('{"error_code": 400}')
    (tmp_path / "EMPTY.json").write_text("")
    macro = landed.ingest_macro_payloads(spark, str(tmp_path))
    assert [(str(r.date), r.interest_rate, r.GDP) for r in macro.collect()] == [("2020-01-31", 1.5, None)]
    assert sorted(r.series_id for r in files.read_macro_observations(spark, str(tmp_path)).collect()) == ["GDP", "POLICY_RATE"]
    got = {(r.file.rsplit("/", 1)[1], r.reason) for r in landed.damaged_rows(spark, str(tmp_path)).collect()}
    assert got == {("CUT.json", "no list of observations"), ("ERROR.json", "no list of observations"), ("GDP.json", "date is missing")}


def test_serving_table_append_and_overwrite(spark, test_data_dir):
    from ledgerpanel.sources import sinks

    df = read_table(spark, os.path.join(test_data_dir, "sf0.001"), "filing_sub").select("adsh", "form")
    path = tempfile.mkdtemp(prefix="rt-table-") + "/t"
    sinks.write_table(df, path, "overwrite")
    sinks.write_table(df, path, "append")
    assert sinks.read_table(spark, path).count() == 2 * df.count()
    sinks.write_table(df, path, "overwrite")
    assert sinks.read_table(spark, path).count() == df.count()


def test_dump_columns_are_found_once_for_each_file(spark, tmp_path):
    """A column's place comes from the header of its file; it is not searched again for every line."""
    # A made-up dump whose columns stand in another order, with one damaged line.
    (tmp_path / "tag.txt").write_text("custom\tversion\ttag\r\n0\tus-gaap/2020\tAssets\r\nx\tus-gaap/2020\tCash\r\n")
    rows, damaged = files.parse_dump_lines(files.dump_lines(spark.read, str(tmp_path / "tag.txt")), "filing_tag")
    assert [(r.tag, r.version, r.custom) for r in rows.collect()] == [("Assets", "us-gaap/2020", 0)]
    assert [(r.line, r.reason) for r in damaged.collect()] == [("x\tus-gaap/2020\tCash", "custom is not a number")]
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.count("array_position(") <= len(rows.columns)
