"""Forecast kernels, text operators, store laws and planted-signal model checks."""

import datetime as dt
import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from ledgerline.operators import timeseries as ts
from ledgerline.sources.store import TableStore, insert_new, replace_by_key


def _seasonal(n=72, seed=0):
    rng = np.random.default_rng(seed)
    t = np.arange(n)
    return 100 + 0.5 * t + 10 * np.sin(2 * np.pi * t / 12) + rng.normal(0, 1.0, n)


def test_error_metrics_worked_example():
    m = ts.error_metrics([100, 200], [110, 180], [90, 100, 120])
    assert math.isclose(m["mae"], 15) and math.isclose(m["rmse"], 15.811, abs_tol=1e-3)
    assert math.isclose(m["mape"], 10) and math.isclose(m["smape"], 10.025, abs_tol=1e-3)


@pytest.mark.parametrize("fit", [
    lambda y, h: ts.fit_smoothing(y, 12, h=h)["forecast"],
    lambda y, h: ts.auto_sarima(y, 12, h)["forecast"],
    lambda y, h: ts.fit_trend_seasonal(y, (np.arange(len(y)) % 12) + 1,
                                       future_months=(np.arange(len(y), len(y) + h) % 12) + 1)["forecast"],
])
def test_forecasters_beat_naive_on_planted_seasonality(fit):
    y = _seasonal()
    train, test = y[:-12], y[-12:]
    mine = ts.error_metrics(test, fit(train, 12), train)["mae"]
    naive = ts.error_metrics(test, np.repeat(train[-1], 12), train)["mae"]
    assert mine < naive


def test_decomposition_recovers_additive_season():
    y = _seasonal(seed=1) - 100.0  # crosses zero, so the additive form is required
    model, trend, seas, resid = ts.classical_decompose(y, 12)
    assert model == "additive"
    true = 10 * np.sin(2 * np.pi * np.arange(12) / 12)
    assert np.max(np.abs(seas[:12] - (true - true.mean()))) < 1.5
    assert np.isnan(trend[:6]).all() and np.isnan(trend[-6:]).all()


def test_adf_separates_random_walk_from_noise():
    rng = np.random.default_rng(4)
    noise = rng.normal(size=200)
    walk = np.cumsum(rng.normal(size=200))
    assert ts.adf_test(noise)["stat"] < ts.adf_test(noise)["crit5"]
    assert ts.adf_test(walk)["stat"] > ts.adf_test(walk)["crit5"]


def test_drift_forecast_floors_at_zero():
    fc = ts.drift_forecast([10, 8, 6, 4, 2, 1], 5)
    assert (fc >= 0).all() and fc[0] < 1


def test_insert_new_keeps_first_copy_and_replay_is_harmless(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.replace("t", spark.createDataFrame([(1, "x")], "k int, v string"))
    batch = spark.createDataFrame([(1, "a", 1), (2, "b", 2), (2, "c", 3)], "k int, v string, o int")
    fresh = insert_new(store, "t", batch.select("k", "v", "o"), "k", ["o"]).collect()
    assert [(r.k, r.v) for r in fresh] == [(2, "b")]
    again = insert_new(store, "t", batch.select("k", "v", "o"), "k", ["o"]).collect()
    assert again == []
    assert sorted((r.k, r.v) for r in store.read("t").collect()) == [(1, "x"), (2, "b")]
    up = replace_by_key(store, "t", spark.createDataFrame([(1, "z")], "k int, v string"), "k")
    assert sorted((r.k, r.v) for r in up.collect()) == [(1, "z"), (2, "b")]


def test_smote_balances_with_interpolated_rows(spark):
    from ledgerline.plans.people import smote
    rng = np.random.default_rng(3)
    rows = [(float(rng.normal()), float(rng.normal()), 0) for _ in range(60)]
    rows += [(float(5 + rng.normal(0, 0.2)), float(5 + rng.normal(0, 0.2)), 1) for _ in range(12)]
    df = spark.createDataFrame(rows, "x double, y double, label int")
    out = smote(df, ["x", "y"], "label", k=3)
    counts = {r.label: r["count"] for r in out.groupBy("label").count().collect()}
    assert counts == {0: 60, 1: 60}
    minority = out.filter("label = 1").agg(F.min("x"), F.max("x")).first()
    lo = min(r[0] for r in rows if r[2] == 1)
    hi = max(r[0] for r in rows if r[2] == 1)
    assert lo - 1e-9 <= minority[0] and minority[1] <= hi + 1e-9
