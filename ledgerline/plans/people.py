"""People analytics: ingest, headcount, overtime series and forecasts, attrition, surveys."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.arith import pct, safe_ratio
from ledgerline.functions.calendar import month_start, week_start
from ledgerline.operators import ml, smoothing, stats, text
from ledgerline.operators import timeseries as ts
from ledgerline.operators import windows
from ledgerline.operators.clean import trim_all
from ledgerline.operators.joins import check_references
from ledgerline.session import stored
from ledgerline.sources.tables import Tables, read_table

AS_OF = "2025-01-01"

#: Cross-validation of the attrition model, the settings it tries, and the features kept.
FOLDS = 5
ATTRITION_GRID = {"maxDepth": [2, 4], "maxIter": [10, 30]}
FEATURES_KEPT = 8

# Workplace issue keywords, in priority order for ties.
STAFF_ISSUE_KEYWORDS = [
    ("workload", ["overtime", "workload", "exhausting", "horarios"]),
    ("pay", ["salary", "pay"]),
    ("management", ["manager", "supervisor", "ignores"]),
    ("facilities", ["parking", "comedor"]),
]


def entries_of_known(t: Tables) -> DataFrame:
    """Time entries, one per entry_id, whose employee exists."""
    entries = t.time_entries.dropDuplicates(["entry_id"])
    return entries.join(t.employees.select("employee_id"), "employee_id", "left_semi")


def headcount_of(t: Tables, columns: tuple[str, ...] = ("department", "status")) -> DataFrame:
    """Every employee with the given ``columns``, leaving flag, means and row counts; ``columns`` must hold the status."""
    entries = t.time_entries.dropDuplicates(["entry_id"]).groupBy("employee_id").agg(
        F.round(F.avg("hours_worked").cast("double"), 2).alias("avg_hours_worked"),
        F.round(F.avg("overtime_hours").cast("double"), 2).alias("avg_overtime_hours"),
        F.count(F.lit(1)).alias("entries"))
    surveys = t.staff_surveys.groupBy("employee_id").agg(
        F.round(F.avg(F.col("satisfaction_score").cast("double")), 2).alias("avg_satisfaction_score"),
        F.count(F.lit(1)).alias("surveys"))
    emp = t.employees.select("employee_id", *columns)
    # all three grow with the staff, so none is broadcast
    out = emp.join(entries.hint("merge"), "employee_id", "left").join(surveys.hint("merge"), "employee_id", "left")
    turnover = F.when(F.lower(trim_all("status")) == "terminated", 1).otherwise(0)
    return out.select("employee_id", *columns, turnover.alias("turnover"),
                      "avg_hours_worked", "avg_overtime_hours", "avg_satisfaction_score",
                      F.coalesce("entries", F.lit(0)).cast("long").alias("entries"),
                      F.coalesce("surveys", F.lit(0)).cast("long").alias("surveys"))


def headcount(spark: SparkSession, root: str) -> DataFrame:
    """Per employee: mean hours, overtime and satisfaction (each child aggregated first), turnover flag."""
    return headcount_of(Tables(spark, root))


def weekly_overtime_of(t: Tables) -> DataFrame:
    own = t.time_entries.dropDuplicates(["entry_id"]).groupBy(
        "employee_id", week_start("work_date", "sunday").alias("week_start")).agg(F.sum("overtime_hours").alias("hours"))
    staff = t.employees.select("employee_id", "department").hint("merge")  # grows with the data, so it is not broadcast
    return own.join(staff, "employee_id").groupBy("week_start", "department").agg(
        F.sum("hours").cast("double").alias("total_overtime"))


def weekly_overtime(spark: SparkSession, root: str) -> DataFrame:
    return weekly_overtime_of(Tables(spark, root))


def attendance_rates(spark: SparkSession, root: str) -> DataFrame:
    entries = entries_of_known(Tables(spark, root))
    weekday = F.weekday("work_date") <= 4
    agg = entries.rollup("shift_type").agg(
        F.grouping("shift_type").alias("_all"),
        F.count_if(weekday).alias("weekday_records"),
        F.count_if(weekday & (F.col("hours_worked") == 0) & (F.col("overtime_hours") == 0)).alias("absences"),
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("overtime_hours") > 0).alias("_ot"))
    return agg.select(F.when(F.col("_all") == 1, "ALL").otherwise(F.col("shift_type")).alias("shift_type"),
                      "weekday_records", "absences",
                      pct("absences", "weekday_records", default=0.0, digits=2).alias("absenteeism_pct"),
                      pct("_ot", "_n", default=0.0, digits=2).alias("overtime_pct"))


# ----------------------------------------------------------------- overtime series

def monthly_series_of(t: Tables) -> DataFrame:
    weekly = weekly_overtime_of(t)
    monthly = weekly.groupBy("department", month_start("week_start").alias("month_start")).agg(
        F.sum("total_overtime").alias("total_overtime"))
    regular = windows.fill_periods(stored(monthly), "department", "month_start", "total_overtime")
    cleaned = windows.mad_clean(regular, "department", "total_overtime", 3.0, "cleaned")
    return windows.interpolate(cleaned, "department", "month_start", "cleaned") \
        .select("department", "month_start", F.col("total_overtime").cast("double"), "cleaned")


def overtime_monthly_series(spark: SparkSession, root: str) -> DataFrame:
    return monthly_series_of(Tables(spark, root))


def overtime_lag_features(spark: SparkSession, root: str) -> DataFrame:
    series = monthly_series_of(Tables(spark, root)).withColumnRenamed("cleaned", "y")
    feats = windows.lag_features(series, "department", "month_start", "y")
    return feats.select("department", "month_start", "y", "lags", "month", "quarter", "year", "month_sin",
                        "month_cos", "ma_3", "std_3", "ma_6", "std_6", "ma_12", "std_12")


def _series_groups(series: DataFrame) -> DataFrame:
    return series.select("department", "month_start", F.col("cleaned").alias("y"))


def overtime_decomposition(spark: SparkSession, root: str) -> DataFrame:
    series = _series_groups(monthly_series_of(Tables(spark, root)))

    def decompose(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month_start")
        y = pdf["y"].to_numpy(dtype=float)
        if len(y) < 24 or np.isnan(y).any():
            return pd.DataFrame(columns=["department", "month_start", "model", "trend", "seasonal", "residual"])
        model, trend, seas, resid = ts.classical_decompose(y, 12)
        return pd.DataFrame({"department": pdf["department"].iloc[0], "month_start": pdf["month_start"],
                             "model": model, "trend": trend, "seasonal": seas, "residual": resid})

    return series.groupBy("department").applyInPandas(
        decompose, "department string, month_start date, model string, trend double, seasonal double, residual double")


def overtime_stationarity(spark: SparkSession, root: str) -> DataFrame:
    """ADF statistic per department (lag by AIC), 5% critical value, coarse p-value, verdict."""
    series = _series_groups(monthly_series_of(Tables(spark, root)))

    def adf(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf.sort_values("month_start")["y"].dropna().to_numpy(dtype=float)
        res = ts.adf_test(y) if len(y) >= 8 else {"stat": float("nan"), "lag": 0, "crit5": float("nan"),
                                                 "crit1": float("nan"), "crit10": float("nan"), "nobs": 0}
        p = ts.adf_pvalue_band(res) if len(y) >= 8 else float("nan")
        return pd.DataFrame({"department": [pdf["department"].iloc[0]], "n": [len(y)], "adf_stat": [res["stat"]],
                             "lags": [res["lag"]], "critical_5pct": [res["crit5"]], "p_value": [p],
                             "stationary": [bool(p <= 0.05) if not math.isnan(p) else None]})

    return series.groupBy("department").applyInPandas(
        adf, "department string, n long, adf_stat double, lags long, critical_5pct double, p_value double, "
             "stationary boolean")


def _backtest_series(y: np.ndarray, forecaster, folds: int = 3, test: int = 6, min_train: int = 24):
    rows = []
    for start, end in ts.expanding_folds(len(y), folds, test, min_train):
        train, actual = y[:start], y[start:end]
        fc = forecaster(train, len(actual))
        if fc is None or not np.all(np.isfinite(fc)):
            continue
        rows.append(ts.error_metrics(actual, fc, train))
    return rows


def _mean_finite(rows, k):
    vals = [r[k] for r in rows if r[k] is not None and math.isfinite(r[k])]
    return float(np.mean(vals)) if vals else float("nan")


def overtime_drift_backtest(spark: SparkSession, root: str) -> DataFrame:
    series = _series_groups(monthly_series_of(Tables(spark, root)))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf.sort_values("month_start")["y"].dropna().to_numpy(dtype=float)
        rows = _backtest_series(y, lambda tr, h: ts.drift_forecast(tr, h))
        if not rows:
            return pd.DataFrame(columns=["department", "folds", "rmse", "mae", "mape", "smape", "r2", "mase"])
        return pd.DataFrame({"department": [pdf["department"].iloc[0]], "folds": [len(rows)],
                             **{k: [_mean_finite(rows, k)] for k in ("rmse", "mae", "mape", "smape", "r2", "mase")}})

    return series.groupBy("department").applyInPandas(
        run, "department string, folds int, rmse double, mae double, mape double, smape double, r2 double, "
             "mase double")


def _candidates():
    def hw(train, h):
        return ts.fit_smoothing(train, 12, h=h)["forecast"]

    def sarima(train, h):
        return ts.auto_sarima(train, 12, h)["forecast"]

    def regression(train, h):
        months = (np.arange(len(train)) % 12) + 1
        fut = (np.arange(len(train), len(train) + h) % 12) + 1
        return ts.fit_trend_seasonal(train, months, future_months=fut)["forecast"]

    def drift(train, h):
        return ts.drift_forecast(train, h)

    return {"holt_winters": hw, "sarima": sarima, "trend_seasonal": regression, "drift": drift}


def _pandas_candidates(series: DataFrame, h: int) -> DataFrame:
    """Backtest metrics and a refit forecast for each per-series candidate (one group per department)."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month_start")
        dept = pdf["department"].iloc[0]
        y = pdf["y"].dropna().to_numpy(dtype=float)
        last = pd.Timestamp(pdf["month_start"].iloc[-1])
        months = ts.month_range(last + pd.DateOffset(months=1), h)
        out = []
        for name, fn in _candidates().items():
            try:
                rows = _backtest_series(y, fn)
                fc = np.asarray(fn(y, h), dtype=float)
                status = "ok" if np.all(np.isfinite(fc)) else "failed"
            except Exception:
                rows, fc, status = [], np.full(h, np.nan), "failed"
            m = {k: _mean_finite(rows, k) for k in ("rmse", "mae", "mape", "smape", "r2", "mase")} if rows else {}
            out.append(pd.DataFrame({"department": dept, "month_start": months, "step": np.arange(1, h + 1),
                                     "yhat": fc, "model": name, "folds": len(rows), "status": status,
                                     **{k: m.get(k, np.nan) for k in ("rmse", "mae", "mape", "smape", "mase")}}))
        return pd.concat(out, ignore_index=True)

    return series.groupBy("department").applyInPandas(
        run, "department string, month_start date, step int, yhat double, model string, folds int, status string, "
             "rmse double, mae double, mape double, smape double, mase double")


def _boosted_candidate(series: DataFrame, h: int, folds: int = 3, test: int = 6, min_train: int = 24) -> DataFrame:
    """Pooled boosted-tree candidate, scored over each department's own folds like its rivals, then refitted.

    One model per fold plus one on all data; their recursions run together.
    """
    own = Window.partitionBy("department")
    longest = series.groupBy("department").count().agg(F.max("count")).first()[0] or 0
    held_out = [n for n in range(test * folds, 0, -test) if longest - n >= min_train]
    fc = windows.boosted_forecast(series, "department", "month_start", "y", h, held_out=[*held_out, 0])
    out = fc.filter(F.col("origin") == len(held_out)).select(
        "department", "month_start", "step", "yhat", F.lit("boosted_trees").alias("model"), F.lit("ok").alias("status"))
    measures = ("rmse", "mae", "mape", "smape", "mase")
    if not held_out:
        return out.select("*", F.lit(0).alias("folds"), *[F.lit(None).cast("double").alias(c) for c in measures])
    change = F.abs(F.col("y") - F.lag("y").over(own.orderBy("month_start")))
    origins = F.explode(F.array(*[F.struct(F.lit(i).alias("origin"), F.lit(n).alias("n")) for i, n in enumerate(held_out)]))
    train = (series.select("department", change.alias("change"), F.count("*").over(own).alias("months"),
                           F.row_number().over(own.orderBy(F.col("month_start").desc())).alias("back"))
             .select("*", origins.alias("o"))  # after the windows, which would else run over the copies
             .filter((F.col("back") > F.col("o.n")) & (F.col("months") - F.col("o.n") >= min_train))
             .groupBy("department", "o.origin").agg(F.avg("change").alias("scale")))
    err, size = F.abs(F.col("y") - F.col("yhat")), F.abs("y") + F.abs("yhat")
    per_fold = (fc.filter((F.col("origin") < len(held_out)) & (F.col("step") <= test))
                .join(series, ["department", "month_start"]).join(train, ["department", "origin"])
                .groupBy("department", "origin").agg(
                    F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(err).alias("mae"),
                    (100 * F.avg(F.try_divide(err, F.abs("y")))).alias("mape"),
                    (100 * F.avg(F.try_divide(2 * err, size))).alias("smape"),
                    F.try_divide(F.avg(err), F.first("scale")).alias("mase")))
    scores = per_fold.groupBy("department").agg(F.count("*").cast("int").alias("folds"), *[F.avg(c).alias(c) for c in measures])
    return out.join(scores, "department", "left")


def overtime_candidates(spark: SparkSession, root: str, h: int = 12, boosted: bool = True) -> DataFrame:
    """Every candidate's 12-month forecast rows with its backtest metrics and composite score.

    Candidates: Holt-Winters, seasonal ARIMA, trend + seasonality regression, drift (per-series
    numpy kernels) and pooled boosted trees (MLlib). composite = .2 RMSE/sd + .2 MAE/sd +
    .3 MAPE/20 + .2 sMAPE/20 + .1 MASE/2, each ratio capped at 1.
    """
    series = stored(_series_groups(monthly_series_of(Tables(spark, root))).filter(F.col("y").isNotNull()).hint("rebalance"))
    cands = _pandas_candidates(series, h)
    if boosted:
        cands = cands.unionByName(_boosted_candidate(series, h))
    stats_ = series.withColumn("_dy", F.col("y") - F.lag("y").over(Window.partitionBy("department").orderBy("month_start"))) \
        .groupBy("department").agg(F.stddev_samp("y").alias("_sd"), F.stddev_samp("_dy").alias("_u"))
    c = cands.join(stats_, "department")

    def cap(x):
        return F.least(F.coalesce(x, F.lit(1.0)), F.lit(1.0))

    composite = (0.2 * cap(F.try_divide(F.col("rmse"), F.col("_sd"))) + 0.2 * cap(F.try_divide(F.col("mae"), F.col("_sd")))
                 + 0.3 * cap(F.col("mape") / 20) + 0.2 * cap(F.col("smape") / 20) + 0.1 * cap(F.col("mase") / 2))
    return c.withColumn("composite", F.when(F.col("folds") > 0, composite))


def overtime_forecast(spark: SparkSession, root: str, h: int = 12, boosted: bool = True) -> DataFrame:
    """Per department: keep the candidate with the lowest backtest composite and forecast 12 months.

    Bounds: +-1.96 u, u the sd of one-step differences of the series; lower floored at 0.
    """
    return choose_overtime_forecast(overtime_candidates(spark, root, h, boosted))


def choose_overtime_forecast(scored: DataFrame) -> DataFrame:
    per_model = scored.groupBy("department", "model").agg(
        F.first("composite", ignorenulls=True).alias("composite"), F.min(F.col("status") == "ok").alias("_ok"),
        F.first("mape", ignorenulls=True).alias("_mape"), F.first("smape", ignorenulls=True).alias("_smape"))
    rank = Window.partitionBy("department").orderBy(F.col("_ok").desc(), F.col("composite").asc_nulls_last(),
                                                    F.col("model"))
    best = per_model.withColumn("_r", F.row_number().over(rank)).filter(F.col("_r") == 1).select(
        "department", "model", "_mape", "_smape", F.col("_ok"))
    chosen = scored.join(best, ["department", "model"])
    yhat = F.greatest(F.coalesce(F.col("yhat"), F.lit(0.0)), F.lit(0.0))
    width = F.lit(ts.Z95) * F.coalesce(F.col("_u"), F.lit(0.0))
    on_target = F.coalesce((F.col("_mape") <= 10) & (F.col("_smape") <= 10), F.lit(False))
    status = F.when(F.col("_ok") & F.col("composite").isNotNull(), "ok").when(F.col("_ok"), "unscored") \
        .otherwise("fallback")
    return chosen.select("department", "month_start", yhat.alias("yhat"),
                         F.greatest(yhat - width, F.lit(0.0)).alias("lower"), (yhat + width).alias("upper"),
                         "model", "composite", on_target.alias("on_target"), status.alias("status"))


def forecast_summaries(forecast: DataFrame, flat_pct: float = 2.0) -> DataFrame:
    """One row per department of an overtime forecast: level, trend, uncertainty, first six months and model mix.

    ``trend_pct`` compares the last month with the first and is 0 when that is
    0; within ``flat_pct`` the trend is flat. ``model_departments`` and
    ``model_share_pct`` say how many departments the same model was chosen for.
    """
    months = F.sort_array(F.collect_list(F.struct("month_start", "yhat")))  # one forecast, a dozen rows
    own = forecast.groupBy("department", "model").agg(
        F.avg("yhat").alias("mean_yhat"), F.min_by("yhat", "month_start").alias("first_yhat"),
        F.max_by("yhat", "month_start").alias("last_yhat"), F.avg(F.col("upper") - F.col("lower")).alias("width"),
        F.slice(F.transform(months, lambda m: m["yhat"]), 1, 6).alias("first_six"))
    trend = F.coalesce(F.try_divide(100 * (F.col("last_yhat") - F.col("first_yhat")), "first_yhat"), F.lit(0.0))
    mix = own.groupBy("model").agg(F.count("*").alias("model_departments"))
    everyone = mix.agg(F.sum("model_departments")).scalar()
    return own.join(mix, "model").withColumn("trend_pct", trend).select(
        "department", "model", "mean_yhat", "first_yhat", "last_yhat", "trend_pct",
        F.when(F.col("trend_pct") > flat_pct, "up").when(F.col("trend_pct") < -flat_pct, "down").otherwise("flat").alias("trend"),
        F.coalesce(F.try_divide(100 * F.col("width"), "mean_yhat"), F.lit(0.0)).alias("band_width_pct"),
        "first_six", "model_departments", (F.lit(100.0) * F.col("model_departments") / everyone).alias("model_share_pct"))


def overtime_forecast_summary(spark: SparkSession, root: str, boosted: bool = True) -> DataFrame:
    """Summary of the twelve-month overtime forecast of each department."""
    return forecast_summaries(stored(overtime_forecast(spark, root, boosted=boosted)))


def overtime_smoothing_search(spark: SparkSession, root: str) -> DataFrame:
    """Backtest score of all fifteen exponential-smoothing forms for each department, with the best one selected."""
    return smoothing.smoothing_search(monthly_series_of(Tables(spark, root)), "department", "month_start", "cleaned")


_FITTED = {"holt_winters": lambda y: ts.fit_smoothing(y, 12)["fitted"],
           "sarima": lambda y: ts.auto_sarima(y, 12)["fitted"],
           "trend_seasonal": lambda y: ts.fit_trend_seasonal(y, np.arange(len(y)) % 12 + 1)["fitted"],
           "drift": ts.drift_fitted}


def fitted_overtime(series: DataFrame, chosen: DataFrame) -> DataFrame:
    """``department, month_start, fitted``: one-step values of the model that ``chosen`` names for each department.

    ``series`` has ``department``, ``month_start`` and ``y`` without nulls.
    Months for which a model has no value have a null or no row.
    """
    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("month_start")
        try:
            values = np.asarray(_FITTED[rows["model"].iloc[0]](rows["y"].to_numpy(dtype=float)), dtype=float)
        except (ValueError, np.linalg.LinAlgError):
            values = np.full(len(rows), np.nan)
        fitted = pd.Series(values, index=rows.index).astype(object)
        return rows[["department", "month_start"]].assign(fitted=fitted.where(np.isfinite(values), None))

    rows = series.join(chosen, "department")
    kept = "department string, month_start date, fitted double"
    found = rows.filter(F.col("model").isin(*_FITTED)).groupBy("department").applyInPandas(fit, kept)
    boosted = chosen.filter(F.col("model") == "boosted_trees")
    if boosted.isEmpty():
        return found
    trees = windows.boosted_fitted(series, "department", "month_start", "y")
    return found.unionByName(trees.join(boosted.select("department"), "department", "left_semi"))


def residual_rows(series: DataFrame, fitted: DataFrame, chosen: DataFrame, last: int = 12) -> DataFrame:
    """Residuals of each department's ``last`` months and their autocorrelation at every lag."""
    latest = Window.partitionBy("department").orderBy(F.col("month_start").desc())
    rows = (series.withColumn("_r", F.row_number().over(latest)).filter(F.col("_r") <= last)
            .join(chosen, "department").join(fitted, ["department", "month_start"], "left")
            .select("department", "month_start", "model", F.col("y").alias("actual"), "fitted",
                    (F.col("y") - F.col("fitted")).alias("residual")))
    in_order = F.sort_array(F.collect_list(F.when(F.col("residual").isNotNull(), F.struct("month_start", "residual"))))

    def total(values):
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    def lagged(lag):
        return total(F.zip_with(F.slice("e", lag + 1, F.col("n") - lag), F.slice("e", 1, F.col("n") - lag),
                                lambda a, b: a * b)) / F.col("power")

    own = (rows.groupBy("department").agg(F.transform(in_order, lambda r: r["residual"]).alias("r"))  # ``last`` values
           .withColumn("n", F.size("r")).withColumn("mean", F.try_divide(total(F.col("r")), "n"))
           .withColumn("e", F.transform("r", lambda x: x - F.col("mean")))
           .withColumn("power", total(F.transform("e", lambda x: x * x)))
           .select("department", F.when((F.col("n") > 1) & (F.col("power") > 0), F.transform(
               F.sequence(F.lit(1), F.greatest(F.col("n") - 1, F.lit(1))), lagged)).alias("autocorrelation")))
    return rows.join(own, "department")


def overtime_residuals_of(series: DataFrame, forecast: DataFrame) -> DataFrame:
    """Residual diagnostics of the models that ``forecast`` chose; ``series`` is the cleaned monthly one."""
    known = _series_groups(series).filter(F.col("y").isNotNull())
    chosen = forecast.select("department", "model").distinct()
    return residual_rows(known, fitted_overtime(known, chosen), chosen)


def overtime_residual_diagnostics(spark: SparkSession, root: str, boosted: bool = True) -> DataFrame:
    """Residuals of each department's chosen forecaster over its last twelve months, with their autocorrelation."""
    return overtime_residuals_of(stored(monthly_series_of(Tables(spark, root))),
                                 stored(overtime_forecast(spark, root, boosted=boosted)))


# ----------------------------------------------------------------- surveys

def staff_issue_mix(spark: SparkSession, root: str, keywords=None) -> DataFrame:
    surveys = Tables(spark, root).staff_surveys.filter(F.col("response").isNotNull())
    cls = F.when(F.col("satisfaction_score") <= 2, "negative").when(F.col("satisfaction_score") == 3, "neutral")
    docs = surveys.withColumn("class", cls).filter(F.col("class").isNotNull())
    docs = docs.withColumn("tokens", text.tokens(F.col("response"))).filter(F.size("tokens") > 0)
    tagged = text.tag_issues(docs, "tokens", keywords or STAFF_ISSUE_KEYWORDS)
    agg = tagged.groupBy("class", "issue").agg(F.count(F.lit(1)).alias("responses"))
    return agg.withColumn("share_pct", F.lit(100.0) * F.col("responses") / F.sum("responses").over(
        Window.partitionBy("class")))


def training_completion_of(training: DataFrame) -> DataFrame:
    """Courses, completed and completion % (2 dp) per employee and plan year."""
    agg = training.groupBy("employee_id", "plan_year").agg(
        F.count(F.lit(1)).alias("courses"),
        F.count_if(F.lower(trim_all("status")) == "completed").alias("completed"))
    return agg.withColumn("completion_pct", pct("completed", "courses", default=0.0, digits=2))


def training_completion(spark: SparkSession, root: str) -> DataFrame:
    """Completion of the planned courses per employee and plan year; re-sent rows count once."""
    return training_completion_of(read_table(spark, root, "training_records").dropDuplicates(["training_id"]))


# ----------------------------------------------------------------- models

def tenure_years(start: str, end: str | None, as_of: str) -> F.Column:
    stop = F.coalesce(F.col(end), F.lit(as_of).cast("date")) if end else F.lit(as_of).cast("date")
    return F.datediff(stop, F.col(start)) / F.lit(365.25)


def employee_features(t: Tables, as_of: str = AS_OF) -> DataFrame:
    """What the staff models learn from, per employee; stored, as each model passes over it many times."""
    hc = headcount_of(t)
    emp = t.employees.select("employee_id", "age", F.col("salary").cast("double").alias("salary"),
                             "performance_score", "gender", "job_role", "shift_type", "location", "hire_date",
                             "termination_date")
    out = hc.join(emp.hint("merge"), "employee_id")
    return stored(out.withColumn("tenure_years", tenure_years("hire_date", "termination_date", as_of)).hint("rebalance"))


def pca_fit(df: DataFrame, cols: list[str], variance: float = 0.8, k: int | None = None):
    """Principal components from one covariance aggregate (a p x p matrix on the driver).

    Returns (scores DataFrame with pc1..pck, explained [(component, variance share, cumulative)],
    loadings [(component, column, loading = vector x sqrt(eigenvalue))]). Component signs are
    fixed so the largest-magnitude entry is positive; k is fixed or the fewest reaching ``variance``.
    """
    p = len(cols)
    aggs = [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    aggs += [F.covar_pop(cols[i], cols[j]).alias(f"c{i}_{j}") for i in range(p) for j in range(i, p)]
    row = df.agg(*aggs).first()
    cov = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] or 0.0
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = np.clip(vals[order], 0.0, None), vecs[:, order]
    total = vals.sum()
    share = vals / total if total > 0 else np.zeros(p)
    cum = np.cumsum(share)
    if k is None:
        k = int(np.searchsorted(cum, variance - 1e-12) + 1)
    k = max(1, min(k, p))
    means = [row[f"m{i}"] for i in range(p)]
    exprs, loadings = [], []
    for j in range(k):
        v = vecs[:, j] * (1 if vecs[np.argmax(np.abs(vecs[:, j])), j] >= 0 else -1)
        e = sum(((F.col(c) - F.lit(means[i])) * F.lit(float(v[i])) for i, c in enumerate(cols)), F.lit(0.0))
        exprs.append(e.alias(f"pc{j + 1}"))
        loadings += [(j + 1, c, float(v[i] * np.sqrt(vals[j]))) for i, c in enumerate(cols)]
    keep = [c for c in df.columns if c not in cols]
    explained = [(j + 1, float(share[j]), float(cum[j])) for j in range(p)]
    return df.select(*keep, *exprs), explained, loadings


def pca_scores(df: DataFrame, cols: list[str], variance: float = 0.8, k: int | None = None) -> DataFrame:
    """Principal-component scores (see :func:`pca_fit`)."""
    return pca_fit(df, cols, variance, k)[0]


def staff_cluster_model(spark: SparkSession, root: str, ks=range(2, 9), seed: int = 42):
    """(assigned rows, k, explained variance, loadings, cost table, component columns) for staff clusters."""
    t = Tables(spark, root)
    f = employee_features(t)
    num = ["age", "salary", "performance_score", "tenure_years", "avg_hours_worked", "avg_overtime_hours",
           "avg_satisfaction_score"]
    meds = stats.medians(f, num)
    for c in num:
        f = f.withColumn(c, F.coalesce(F.col(c).cast("double"), F.lit(meds[c])))
    depts = [r[0] for r in f.select("department").distinct().orderBy("department").collect()]
    for d in depts:
        f = f.withColumn(f"dept_{d}", F.when(F.col("department") == d, 1.0).otherwise(0.0))
    cols = num + [f"dept_{d}" for d in depts]
    scaled, _ = ml.standardize(f, cols, "_z")
    zcols = [c + "_z" for c in cols]
    comps, explained, loadings = pca_fit(scaled.select("employee_id", *zcols), zcols, 0.8)
    pcols = [c for c in comps.columns if c.startswith("pc")]
    comps = comps.withColumn("_rid", F.col("employee_id")).cache()
    k, assigned, _, table = ml.choose_k_by_cost_ratio(comps, pcols, ks, seed, rule="drops")
    return assigned, k, explained, loadings, table, pcols


def staff_clusters(spark: SparkSession, root: str, ks=range(2, 9), seed: int = 42) -> DataFrame:
    """PCA (80% variance) on standardised features, then k-means with the largest drop-ratio elbow."""
    assigned, k, _, _, _, _ = staff_cluster_model(spark, root, ks, seed)
    return assigned.select("employee_id", F.col("cluster").cast("int"), F.lit(k).alias("k"))


def staff_sentiment(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Naive Bayes on 1-2-gram counts of survey responses, labels from satisfaction."""
    from ledgerline.plans.textmodels import naive_bayes_sentiment
    surveys = Tables(spark, root).staff_surveys.filter(F.col("response").isNotNull())
    label = F.when(F.col("satisfaction_score") >= 4, "positive").when(
        F.col("satisfaction_score") == 3, "neutral").when(F.col("satisfaction_score") <= 2, "negative")
    docs = surveys.withColumn("tokens", text.tokens(F.col("response"))).filter(F.size("tokens") > 0) \
        .withColumn("label", label).select(F.col("survey_id"), "tokens", "label")
    scored, _ = naive_bayes_sentiment(docs, "survey_id", seed=seed)
    return scored


def train_attrition(spark: SparkSession, root: str, as_of: str = AS_OF, seed: int = 42):
    """Fit the attrition model; returns (model, threshold, hold-out metrics, every employee scored).

    The settings are tuned by cross-validation on F1 and the strongest features
    kept. Synthetic leavers lie between two leavers of one fold, so a fold is
    judged by a model that saw nothing of it.
    """
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler, VectorSlicer
    from pyspark.ml.functions import vector_to_array
    t = Tables(spark, root)
    f = employee_features(t, as_of)
    med_sat = stats.medians(f, ["avg_satisfaction_score"])["avg_satisfaction_score"]
    long_tenure = F.col("tenure_years") > F.lit(1 / 365.25)
    f = (f.withColumn("avg_hours_worked", F.coalesce("avg_hours_worked", F.when(long_tenure, 8.0).otherwise(0.0)))
         .withColumn("avg_overtime_hours", F.coalesce("avg_overtime_hours", F.when(long_tenure, 8.0).otherwise(0.0)))
         .withColumn("avg_satisfaction_score", F.coalesce("avg_satisfaction_score", F.lit(med_sat))))
    f = impute_performance(f, seed)
    cats = ["department", "job_role", "shift_type", "location", "gender"]
    num = ["age", "salary", "performance_score", "tenure_years", "avg_hours_worked", "avg_overtime_hours",
           "avg_satisfaction_score"]
    f = f.withColumn("label", F.col("turnover").cast("double"))
    train, test = ml.stratified_split(f, "employee_id", "turnover", 0.8, seed)
    leavers, stayers = (train.filter(F.col("turnover") == y).count() for y in (1, 0))
    folds = max(1, min(FOLDS, leavers, stayers))
    train = ml.stratified_folds(train, "employee_id", "turnover", folds, seed)
    train = stored(smote(train, num, "turnover", seed=seed, within="fold", mark="made").hint("rebalance"))
    encoder = Pipeline(stages=[StringIndexer(inputCol=c, outputCol=c + "_i", handleInvalid="keep") for c in cats] + [
        OneHotEncoder(inputCols=[c + "_i" for c in cats], outputCols=[c + "_o" for c in cats], handleInvalid="keep"),
        VectorAssembler(inputCols=num + [c + "_o" for c in cats], outputCol="all_features", handleInvalid="keep")]).fit(train)
    rows = stored(encoder.transform(train).select(
        "label", "all_features", "fold", F.when(F.col("made"), 0.0).otherwise(1.0).alias("real")).hint("rebalance"))
    trees = GBTClassifier(labelCol="label", featuresCol="features", maxIter=20, maxDepth=4, seed=seed)
    chosen = VectorSlicer(inputCol="all_features", outputCol="features",
                          indices=ml.select_features(rows, "all_features", trees, FEATURES_KEPT))
    rows = chosen.transform(rows)
    best = ml.tune_on_f1(rows, trees, ATTRITION_GRID, folds, "fold", "real") if folds > 1 else trees.fit(rows)
    model = PipelineModel([*encoder.stages, chosen, best])
    hold = model.transform(test).withColumn("p", vector_to_array("probability")[1]).cache()
    threshold = ml.best_f1_threshold(hold, "turnover", "p", grid=[round(0.05 * i, 2) for i in range(1, 20)],
                                     min_recall=0.85)
    m = ml.confusion_metrics(hold.withColumn("pred", (F.col("p") >= threshold).cast("int")), "turnover", "pred").first()
    auc = ml.binary_auc(hold, "turnover", "p")
    metrics = {"auc": auc, "recall": m["recall"], "f1": m["f1"], "precision": m["precision"],
               "accuracy": m["accuracy"], "threshold": threshold}
    scored = model.transform(f).select("employee_id", "turnover", vector_to_array("probability")[1].alias("probability"))
    return model, threshold, metrics, scored


def risk_level(p: F.Column) -> F.Column:
    """'High' at >= 0.90, 'Moderate' at >= 0.70, otherwise (NULL too) 'No Risk'."""
    return F.when(p >= 0.90, "High").when(p >= 0.70, "Moderate").otherwise("No Risk")


def attrition_model(spark: SparkSession, root: str, as_of: str = AS_OF, seed: int = 42) -> DataFrame:
    """Boosted-tree attrition probability per employee with a best-F1 (recall >= 0.85) threshold."""
    _, threshold, _, scored = train_attrition(spark, root, as_of, seed)
    return scored.select("employee_id", "probability",
                         (F.col("probability") >= F.lit(threshold)).cast("int").alias("predicted"),
                         risk_level(F.col("probability")).alias("risk_level"))


def attrition_risk_summary(scored: DataFrame) -> DataFrame:
    """Stayers at >= 0.75 and >= 0.90 (count and % of stayers) and the mean probability of leavers
    the model flags (true positives at 0.5)."""
    stay = F.col("turnover") == 0
    return scored.agg(
        F.count_if(stay).alias("stayers"),
        F.count_if(stay & (F.col("probability") >= 0.75)).alias("stayers_at_075"),
        F.count_if(stay & (F.col("probability") >= 0.90)).alias("stayers_at_090"),
        F.avg(F.when((F.col("turnover") == 1) & (F.col("probability") >= 0.5), F.col("probability")))
        .alias("mean_probability_true_positives")) \
        .withColumn("pct_stayers_at_075", F.try_divide(100.0 * F.col("stayers_at_075"), F.col("stayers"))) \
        .withColumn("pct_stayers_at_090", F.try_divide(100.0 * F.col("stayers_at_090"), F.col("stayers")))


def impute_performance(df: DataFrame, seed: int = 42) -> DataFrame:
    """Missing performance scores: rounded boosted-tree prediction from other features; 3 if none known."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor
    feats = ["age", "salary", "tenure_years", "avg_hours_worked", "avg_overtime_hours", "avg_satisfaction_score"]
    known = df.filter(F.col("performance_score").isNotNull())
    if known.limit(1).count() == 0:
        return df.withColumn("performance_score", F.coalesce("performance_score", F.lit(3)))
    asm = VectorAssembler(inputCols=feats, outputCol="_pf", handleInvalid="keep")
    model = GBTRegressor(featuresCol="_pf", labelCol="_y", maxIter=20, maxDepth=3, seed=seed).fit(
        asm.transform(known.withColumn("_y", F.col("performance_score").cast("double"))))
    pred = model.transform(asm.transform(df)).withColumn(
        "performance_score", F.coalesce(F.col("performance_score"), F.round("prediction").cast("int")))
    return pred.drop("_pf", "prediction")


def smote(df: DataFrame, cols: list[str], label: str, k: int = 5, seed: int = 42, projections: int = 3,
          block: int = 1000, within: str | None = None, mark: str | None = None) -> DataFrame:
    """Synthetic minority rows between near neighbours (Chawla et al. 2002) until classes balance.

    Neighbour candidates are bounded per row: minority rows (standardised) are
    projected on a few seeded random directions, each projection is ordered with
    a range-partitioned rank, and the ``k`` rows on either side become candidates;
    a task orders about ``block`` of them. The ``k`` nearest candidates
    by Euclidean distance are the neighbours; new rows interpolate at a seeded
    fraction between a row and one of its neighbours. ``within`` names a column
    that neighbours must share; a row alone there gets no new ones. ``mark``
    names a boolean column to add, true for new rows.
    """
    from ledgerline.operators.ordering import global_rank
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    group = [within] if within else []
    given = df.withColumn(mark, F.lit(False)) if mark else df
    if len(counts) < 2:
        return given
    (_, big), (mino, small) = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:2]
    need = big - small
    if need <= 0 or small < 2:
        return given
    minority = df.filter(F.col(label) == mino).withColumn("_mid", F.monotonically_increasing_id())
    minority = minority.fillna({c: 0.0 for c in cols}).checkpoint()
    z, _ = ml.standardize(minority.select("_mid", *group, *cols), cols, "_z")
    zcols = [c + "_z" for c in cols]
    z = z.select("_mid", *group, *zcols).cache()
    cands = None
    for p_i in range(projections):
        direction = np.random.default_rng(seed + p_i).normal(size=len(zcols))
        proj = sum((F.col(c) * F.lit(float(direction[i])) for i, c in enumerate(zcols)), F.lit(0.0))
        ranked = global_rank(z.select("_mid", *group, proj.alias("_proj")), ["_proj", "_mid"], by=within, rank_col="_r")
        # the last k rows before a block and the first k after it are in it too, as neighbours only
        own = F.floor((F.col("_r") - 1) / block)
        ranked = ranked.withColumn("_blk", F.explode(F.sequence(F.floor((F.col("_r") - 1 - k) / block),
                                                                F.floor((F.col("_r") - 1 + k) / block))))
        w = Window.partitionBy(*group, "_blk").orderBy("_r")
        near = F.array(*[F.lag("_mid", j).over(w) for j in range(1, k + 1)],
                       *[F.lead("_mid", j).over(w) for j in range(1, k + 1)])
        part = ranked.select("_mid", near.alias("_near"), (F.col("_blk") == own).alias("_own")).filter("_own") \
            .select("_mid", F.explode("_near").alias("_other")).filter(F.col("_other").isNotNull())
        cands = part if cands is None else cands.unionByName(part)
    a = z.select("_mid", *[F.col(c).alias("a_" + c) for c in zcols])
    b = z.select(F.col("_mid").alias("_other"), *[F.col(c).alias("b_" + c) for c in zcols])
    dist = sum((F.col("a_" + c) - F.col("b_" + c)) ** 2 for c in zcols)
    pairs = cands.distinct().join(a, "_mid").join(b, "_other").withColumn("_d", dist)
    nearest = pairs.withColumn("_nr", F.row_number().over(Window.partitionBy("_mid").orderBy("_d", "_other"))) \
        .filter(F.col("_nr") <= k).select("_mid", "_other", "_nr")
    # every row gets need // small new ones, and as many rows as are still missing get one more
    places = global_rank(minority.select("_mid", ml.hash_unit(F.col("_mid"), seed).alias("_u")), ["_u", "_mid"], rank_col="_place")
    share = F.lit(need // small) + F.when(F.col("_place") <= need % small, 1).otherwise(0)
    raw_a = minority.select("_mid", *[F.col(c).alias("va_" + c) for c in cols], *[c for c in df.columns if c not in cols])
    raw_b = minority.select(F.col("_mid").alias("_other"), *[F.col(c).alias("vb_" + c) for c in cols])
    # sample s of a row uses its ((s mod neighbours) + 1)-th nearest neighbour with its own random gap
    have = nearest.groupBy("_mid").agg(F.max("_nr").alias("_kk"))
    samples = have.join(places, "_mid").withColumn("_share", share).filter("_share > 0") \
        .select("_mid", "_kk", F.explode(F.sequence(F.lit(0), F.col("_share") - 1)).alias("_s")) \
        .withColumn("_nr", (F.pmod(F.col("_s"), F.col("_kk")) + 1).cast("int"))
    chosen = samples.join(nearest, ["_mid", "_nr"]).join(raw_a, "_mid").join(raw_b, "_other") \
        .withColumn("_g", ml.hash_unit(F.concat_ws(":", F.col("_mid").cast("string"), F.col("_other").cast("string"),
                                                   F.col("_s").cast("string")), seed))
    new_cols = {c: F.col("va_" + c) + F.col("_g") * (F.col("vb_" + c) - F.col("va_" + c)) for c in cols}
    rows = chosen.select(*[new_cols[c].alias(c) if c in cols else F.col(c) for c in df.columns])
    return given.unionByName(rows.withColumn(mark, F.lit(True)) if mark else rows)
