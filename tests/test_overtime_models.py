"""Smoothing forms, fitted values and residual diagnostics of the overtime forecasters, on series made up for the tests."""

import datetime as dt
import math

import numpy as np


from ledgerline.operators import smoothing
from ledgerline.operators import timeseries as ts
from ledgerline.plans import jobs, people
from ledgerline.sources.store import TableStore


def months(n, start=2021):
    return [dt.date(start + k // 12, k % 12 + 1, 1) for k in range(n)]


def series(n=48, seed=0):
    t = np.arange(n)
    return (100 + 2 * t) * (1 + 0.3 * np.sin(2 * np.pi * t / 12)) + np.random.default_rng(seed).normal(0, 1, n)


def test_a_noiseless_series_is_fitted_by_its_own_form():
    t = np.arange(36)
    season = 10 * np.cos(2 * np.pi * t / 12)
    made = {("add", "add", False): 50 + 3.0 * t + season, ("none", "mul", False): 50 * (1 + season / 40),
            ("mul", "none", False): 50 * 1.02 ** t, ("none", "none", False): np.full(36, 7.0)}
    for form, y in made.items():
        fit = smoothing.fit_form(y, *form, h=12)
        assert fit.sse < 1e-6 * np.square(y).sum() and np.allclose(fit.fitted, y, rtol=0.02)
    assert np.allclose(smoothing.fit_form(made["mul", "none", False], "mul", "none", h=3).forecast,
                       50 * 1.02 ** np.arange(36, 39), rtol=1e-3)


def test_starting_values_are_fitted_too():
    y = series()
    fit = smoothing.fit_form(y, "add", "mul")
    model = smoothing._Recursion(y, "add", "mul", False, 12)
    started = [np.square(y - model.run(model.start(w)[:, None])[0][:, 0]).sum() for w in smoothing._STARTS]
    assert fit.sse < 0.8 * min(started)


def test_season_of_a_series_with_zeros_is_additive():
    y = np.maximum(series() - 120, 0)
    assert smoothing.fit_form(y, "none", "mul").sse == smoothing.fit_form(y, "none", "add").sse


def test_search_selects_one_form_and_survives_bad_series(spark):
    rows = [("a", m, float(v)) for m, v in zip(months(48), series())]
    rows += [("b", m, 1.0) for m in months(12)] + [("c", m, None) for m in months(3)]
    rows += [("d", m, float(v)) for m, v in zip(months(36), np.r_[np.zeros(35), 5.0])]
    table = spark.createDataFrame(rows, "department string, month_start date, y double")
    search = smoothing.smoothing_search(table, "department", "month_start", "y")
    found = search.collect()
    assert len(found) == 15 * 4
    for department in "abcd":
        own = [r for r in found if r.department == department]
        scored = [r for r in own if r.composite is not None]
        assert sum(r.selected for r in own) == bool(scored)
        assert all((r.status == "ok") == (r.composite is not None) for r in own)
        if department in "bc":
            assert {r.status for r in own} == {"short"}
        elif scored:
            assert next(r.composite for r in own if r.selected) == min(r.composite for r in scored)
    best = next(r for r in found if r.department == "a" and r.selected)
    assert best.seasonal == "mul" and best.trend != "none"
    refit = smoothing.refit_selected(table.filter("department = 'a'"), search, "department", "month_start", "y", 6)
    assert refit.count() == 54 and refit.filter("forecast is not null").count() == 6


def test_fitted_values_of_arima_are_one_step_forecasts():
    y = series(60)
    fit = ts.fit_sarima(y, (0, 1, 1), (0, 1, 1), 12, 1)
    assert np.isnan(fit["fitted"][:13]).all() and np.isfinite(fit["fitted"][13:]).all()
    assert not np.allclose(fit["fitted"][13:], y[13:])
    walk = ts.fit_sarima(y, (0, 1, 0), (0, 0, 0), 12, 1)
    assert np.allclose(walk["fitted"][1:], y[:-1]) and math.isclose(walk["forecast"][0], y[-1])


def test_residual_rows_and_autocorrelation(spark):
    rng = np.random.default_rng(1)
    y = {d: rng.normal(100, 9, n) for d, n in (("a", 40), ("b", 5), ("flat", 14))}
    y["flat"][:] = 4.0
    table = spark.createDataFrame([(d, m, float(v)) for d in y for m, v in zip(months(len(y[d])), y[d])],
                                  "department string, month_start date, y double")
    chosen = spark.createDataFrame([(d, "drift") for d in y], "department string, model string")
    out = people.residual_rows(table, people.fitted_overtime(table, chosen), chosen).orderBy("month_start").collect()
    assert {d: sum(r.department == d for r in out) for d in y} == {"a": 12, "b": 5, "flat": 12}
    for department, values in y.items():
        own, fitted = [r for r in out if r.department == department], ts.drift_fitted(values)[-12:]
        for r, value, expected in zip(own, values[-12:], fitted):
            assert r.actual == value and (r.residual is None if np.isnan(expected) else math.isclose(r.residual, value - expected))
        e = np.array([r.residual for r in own if r.residual is not None])
        e = e - e.mean()
        if department == "flat":
            assert own[0].autocorrelation is None
        else:
            assert np.allclose(own[0].autocorrelation, [(e[k:] * e[:-k]).sum() / (e * e).sum() for k in range(1, len(e))])


def test_forecast_summary_of_worked_rows(spark):
    rows = [(d, m, v, v - 1, v + 2, "drift" if d == "a" else "sarima")
            for d, first, step in (("a", 10.0, 1.0), ("b", 0.0, 0.0), ("c", 100.0, -1.0))
            for m, v in zip(months(12), first + step * np.arange(12))]
    forecast = spark.createDataFrame([(d, m, float(v), float(lo), float(hi), k) for d, m, v, lo, hi, k in rows],
                                     "department string, month_start date, yhat double, lower double, upper double, model string")
    a, b, c = people.forecast_summaries(forecast).orderBy("department").collect()
    assert (a.mean_yhat, a.first_yhat, a.last_yhat, a.trend, a.first_six) == (15.5, 10, 21, "up", [10, 11, 12, 13, 14, 15])
    assert math.isclose(a.trend_pct, 110) and math.isclose(a.band_width_pct, 300 / 15.5)
    assert (b.trend_pct, b.trend, b.band_width_pct, c.trend, c.model_departments) == (0, "flat", 0, "down", 2)
    assert math.isclose(a.model_share_pct, 100 / 3)



def test_boosted_trees_are_scored_like_their_rivals(spark, small_dir):
    known = people._series_groups(people.overtime_monthly_series(spark, small_dir)).filter("y is not null")
    forecast = people._boosted_candidate(known, 6).collect()
    lengths = {r.department: r["count"] for r in known.groupBy("department").count().collect()}
    assert {r.department: r.folds or 0 for r in forecast} == {
        d: len(ts.expanding_folds(n)) for d, n in lengths.items() if d in {r.department for r in forecast}}


def test_smoothing_job_writes_scores_and_refits(spark, small_dir, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert jobs.publish_overtime_smoothing(spark, small_dir, store) % 15 == 0
    forms = store.read("overtime_smoothing_forms")
    refitted = store.read("overtime_smoothing_forecast").filter("forecast is not null").groupBy("department").count()
    assert {(r.department, r["count"]) for r in refitted.collect()} == {
        (r.department, 12) for r in forms.filter("selected").collect()}


def test_trend_counts_missing_months():
    at = np.r_[0:12, 24:36]  # a year is missing
    found = ts.fit_trend_seasonal(5 + 2.0 * at, at % 12 + 1, future_months=[5, 6], at=at, future_at=[40, 41])
    assert np.allclose(found["forecast"], [85, 87])
