"""Values of jobs that no SQL statement covers, against pandas and NumPy."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerpanel.__main__ import main
from ledgerpanel.operators import labels as lab_ops
from ledgerpanel.operators import models as m
from ledgerpanel.operators import sequences
from ledgerpanel.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from ledgerpanel.plans import filings, models, panel
from ledgerpanel.schemas import MACRO_COLUMNS


def test_macro_correlation(spark, test_data_dir):
    data_dir = os.path.join(test_data_dir, "sf0.001")
    want = panel.macro_frame(spark, data_dir).toPandas()[MACRO_COLUMNS].corr()
    for r in panel.macro_correlation(spark, data_dir).collect():
        assert r["corr"] == pytest.approx(want.loc[r.a, r.b])


def test_levels_ahead_against_the_training_median(spark, test_data_dir):
    data_dir = os.path.join(test_data_dir, "sf0.01")
    base = models.median_label(spark, data_dir).toPandas().sort_values(["cik", "ticker", "date", "filed"])
    got = models.forward_level_label(spark, data_dir, steps=(2, 12)).toPandas()
    assert base["median"].iloc[0] == pytest.approx(np.median(base.loc[(base.split == "train") & base.value.notna(), "value"]))
    for steps in (2, 12):
        ahead = base.groupby(["cik", "ticker"]).value.shift(-steps).dropna()
        rows = got[got.steps == steps]
        assert len(rows) == len(ahead) and rows.target.sum() == (ahead > base["median"].iloc[0]).sum()
        assert sorted(rows.ahead) == pytest.approx(sorted(ahead))


def test_serving_table_holds_the_panel(spark, test_data_dir):
    data_dir = os.path.join(test_data_dir, "sf0.01")
    rows = panel.stored_panel(spark, data_dir).toPandas()
    got = panel.build_serving_table(spark, data_dir).toPandas()
    assert got.shape == (len(rows), 52) and set(got.qtr) <= {"Q1", "Q2", "Q3", "Q4"}
    for name in ("Revenues", "market_cap", "small_cap", "GDP"):
        assert np.nansum(got[name].astype(float)) == pytest.approx(np.nansum(rows[name].astype(float)))
    assert sorted(got.date) == sorted(str(d)[:10] for d in rows.date)


def test_reported_statement_values(spark):
    facts = pd.DataFrame([("a", "EQ", t, v) for t, v in (
        ("StockholdersEquity", 4.0), ("StockholdersEquity", 6.0), ("StockholdersEquityIncludingPortionAttributableToNoncontrollingInterest", 9.0))] + [
        ("b", "EQ", "StockholdersEquityIncludingPortionAttributableToNoncontrollingInterest", 7.0), ("c", "IS", "Revenues", 1.0)],
        columns=["adsh", "stmt", "tag", "value"]).assign(cik=1, name="n", sic=1, form="10-K", fy=2020, fp="FY", filed=20210201, ddate=20201231, qtrs=0)
    tags = ["StockholdersEquity", "StockholdersEquityIncludingPortionAttributableToNoncontrollingInterest"]
    out = {r.adsh: r for r in filings.reported_statement(spark.createDataFrame(facts), "EQ", tags).collect()}
    assert (out["a"].Equity, out["b"].Equity, set(out)) == (5.0, 7.0, {"a", "b"}) and str(out["a"].period_end) == "2020-12-31"
    assert [r.adsh for r in filings.reported_statement(spark.createDataFrame(facts), "EQ", tags, max_missing=1).collect()] == ["a"]


def test_recurrent_state_tells_the_order_of_quarters(spark):
    rng = np.random.default_rng(8)
    seqs = rng.normal(size=(3000, 4, 3))
    label = (seqs[:, 3, 0] - seqs[:, 1, 0] > 0).astype(int)  # the same quarters in another order have another label
    rows = spark.createDataFrame([(s.tolist(), int(y), i % 5) for i, (s, y) in enumerate(zip(seqs, label))],
                                 "features array<array<double>>, target int, part int")
    states = sequences.with_recurrent_state(rows, ["target", "part"]).persist()
    model = m.fit_pipeline(m.logistic(c=10.0, max_iter=200, n=2400), states.where("part > 0"))
    scored = m.scored(model, states.where("part = 0"), ["target"])
    assert scored.agg(F.avg((F.col("prediction") == F.col("target")).cast("int"))).first()[0] > 0.9


def test_cross_validation_finds_a_planted_rule(spark):
    rng = np.random.default_rng(9)
    # Made-up panel rows of 40 tickers: growth depends on the revenues alone, and every ticker has as many rows of either label.
    i = np.arange(400)
    target = i // 40 % 2
    features = {c: np.zeros(400) for c in NUMERIC_FEATURES} | dict.fromkeys(CATEGORICAL_FEATURES, "1") | {
        "Revenues": (2 * target - 1) * (1 + rng.random(400)), "market_cap": rng.normal(size=400)}
    rows = pd.DataFrame(features | {
        "cik": i % 40, "ticker": [f"T{n % 40}" for n in i], "quarter": "2020-Q1", "date": pd.Timestamp("2020-01-01"), "filed": i,
        "target": target, "split": np.where(i % 40 < 8, "test", "train")})
    out = {r.metric: r for r in models.cross_validation(spark.createDataFrame(rows), 2).collect()}
    assert set(out) == {"accuracy", "precision", "recall", "f1"}
    assert all(r.cv_mean > 0.95 and r.test > 0.95 for r in out.values())
    nothing = models.cross_validation(spark.createDataFrame(rows).where("split = 'test'"), 3).collect()
    assert [(r.cv_mean, r.test) for r in nothing] == [(None, None)] * 4


def test_grid_search_prefers_settings_that_predict(spark):
    rng = np.random.default_rng(10)
    x = rng.normal(size=(300, 2))
    rows = spark.createDataFrame([(i, "T", i, i, int(a > 0.5), [float(a), float(b)]) for i, (a, b) in enumerate(x)],
                                 "cik int, ticker string, date int, filed int, target int, features array<double>")
    table, model = models.search_grid(rows, [1e-9, 1.0], [50, 100], k=3)
    out = {(r.C, r.max_iter): r for r in table.collect()}
    assert [point for point, r in out.items() if r.best] == [(1.0, 50)]
    # So strong a penalty leaves no positive prediction, which counts as precision 0.
    assert out[1e-9, 50].mean_precision == 0 and out[1.0, 100].mean_precision > 0.9
    right = m.scored(model, rows, ["target"]).where("prediction = target").count()
    assert right > 285
    table, model = models.search_grid(rows.limit(0), [1.0], [50])
    assert model is None and [tuple(r) for r in table.collect()] == [(1.0, 50, None, False)]


def test_sequence_scenarios_report_their_rates(spark):
    rng = np.random.default_rng(11)
    seqs = rng.normal(size=(600, 4, 2))
    rows = [(f"T{i % 20}", s.tolist(), float(s[3, 0] > 0)) for i, s in enumerate(seqs)]
    df = spark.createDataFrame(rows, "ticker string, features array<array<double>>, target double")
    out = models._sequence_run(spark, df, "planted").first()
    held_out = {r.ticker for r in lab_ops.group_split(df.select("ticker"), "ticker", 0.2, 42).where("split = 'test'").collect()}
    assert out.positive_rate == pytest.approx(np.mean([y for t, _, y in rows if t not in held_out]))
    assert out.scenario == "planted" and out.accuracy > 0.85 and out.precision > 0.8 and out.recall > 0.8
    one_class = models._sequence_run(spark, df.where("target = 1"), "one class").first()
    assert one_class.positive_rate is None and one_class.accuracy is None


def test_command_line_prints_sorted_rows(spark, test_data_dir, capfd):
    main(["panel.build_macro", os.path.join(test_data_dir, "sf0.001"), "--sort=-date", "--offset", "1", "--show", "2"])
    dates = [line.split("|")[1].strip() for line in capfd.readouterr().out.splitlines() if line.startswith("|2")]
    every = sorted((str(r.date) for r in panel.macro_frame(spark, os.path.join(test_data_dir, "sf0.001")).select("date").collect()), reverse=True)
    assert dates == every[1:3]


def test_grid_search_fits_converged_settings_once(spark, monkeypatch):
    """A fit that converges before the smallest limit serves the larger limits; the table has every setting."""
    rows = spark.createDataFrame([(i, "A", str(i), i, i % 2, [float(i % 2) + i % 7, 1.0]) for i in range(60)],
                                 "cik long, ticker string, date string, filed int, target int, features array<double>")
    fitted, logistic = [], models.m.logistic
    monkeypatch.setattr(models.m, "logistic", lambda *a, **b: fitted.append(a) or logistic(*a, **b))
    table, _ = models.search_grid(rows, [1.0], [500, 1000, 1500], k=3)
    assert len(fitted) == 4  # one for each fold and the final one
    found = table.collect()
    assert [r["max_iter"] for r in found] == [500, 1000, 1500] and len({r["mean_precision"] for r in found}) == 1


def test_sequences_start_from_small_partitions(spark, test_data_dir, monkeypatch):
    """Sequences repeat each row several times, so the rows are spread by the size they will have."""
    data = test_data_dir + "/sf0.001"
    monkeypatch.setattr(models.m, "PARTITION_VALUES", (1_000, 1_000))
    prepared = models.prepared_panel(spark, data)
    values = prepared.count() * len(prepared.first()["features"]) * 12
    assert models.sequences(prepared).rdd.getNumPartitions() >= values / 1_000 > 4


def test_scenarios_run_side_by_side(spark, test_data_dir, monkeypatch):
    """Each scenario waits for another one here, which only scenarios that run at the same time get past."""
    meet = Barrier(2, timeout=60)
    monkeypatch.setattr(models, "_sequence_run", lambda spark, seqs, name: meet.wait() >= 0 and spark.createDataFrame([(name,)], "scenario string"))
    out = models.scenario_sweep(spark, test_data_dir + "/sf0.001", lengths=(4,), thresholds=(0.5,))
    assert {r.scenario for r in out.collect()} == {"L4_h4_t50_all", "L4_h4_t50_small"}


def test_models_trained_together_share_one_preparer(spark, test_data_dir, monkeypatch):
    fitted, fit = [], models.FeaturePreparer.fit
    monkeypatch.setattr(models, "_PREPARERS", {})
    monkeypatch.setattr(models.FeaturePreparer, "fit", lambda self, df: fitted.append(1) or fit(self, df))
    with ThreadPoolExecutor(3) as pool:
        found = list(pool.map(lambda _: models.full_preparer(spark, test_data_dir + "/sf0.001"), range(3)))
    assert len(fitted) == 1 and found[0] is found[1] is found[2]
