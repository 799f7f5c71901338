"""The credit master and what hangs on it: stored approval model, segments, predicted bands, demand forecast."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.arith import pct
from ledgerline.operators import ml
from ledgerline.operators import timeseries as ts
from ledgerline.plans import credit
from ledgerline.session import scratch_path, stored
from ledgerline.sources.models import ModelStore

APPROVAL_MODEL = "credit_approval"
#: Candidate numbers of applicant segments.
SEGMENT_KS = list(range(2, 11))
#: Forecast measures, each with whether it waits for decisions and its largest possible value.
DEMAND_MEASURES = (("total_solicitudes", False, None), ("solicitudes_aprobadas", True, None), ("tasa_aprobacion", True, 100.0))


# ----------------------------------------------------------------- stored approval model

def save_approval_model(spark: SparkSession, root: str, models: ModelStore, seed: int = 42, apps: DataFrame | None = None):
    """Train the approval model on the reviewed applications and save it with its threshold.

    Returns the version, the hold-out metrics and the scored hold-out rows.
    """
    model, threshold, metrics, scored = credit.train_logistic(spark, root, seed, apps)
    return models.save(APPROVAL_MODEL, model, {"threshold": threshold, "metrics": dict(metrics)}), metrics, scored


def _default_models(spark: SparkSession, root: str) -> ModelStore:
    return ModelStore(spark, scratch_path(spark, "models", hashlib.sha256(root.encode()).hexdigest()[:12]))


def load_approval_model(spark: SparkSession, root: str, models: ModelStore | None = None, apps: DataFrame | None = None):
    """The latest saved approval model and its threshold; trains and saves one only where none was saved yet."""
    models = models or _default_models(spark, root)
    if not models.versions(APPROVAL_MODEL):
        save_approval_model(spark, root, models, apps=apps)
    model, settings = models.load(APPROVAL_MODEL)
    return model, settings["threshold"]


def credit_score_pending(spark: SparkSession, root: str, models: ModelStore | None = None) -> DataFrame:
    """Every application with the saved model's prediction where it is still pending."""
    return credit.score_pending(credit.credit_prepare(spark, root), *load_approval_model(spark, root, models))


def credit_predicted_summary(spark: SparkSession, root: str, models: ModelStore | None = None) -> DataFrame:
    """Predicted approvals, rejections and rate among pending applications, by week and overall (NULL week)."""
    return credit.predicted_summary(credit_score_pending(spark, root, models), credit.credit_prepare(spark, root))


# ----------------------------------------------------------------- master and bands

def credit_scored_master(spark: SparkSession, root: str, models: ModelStore | None = None) -> DataFrame:
    """Every application with its state, the saved model's prediction if pending, and its segment."""
    apps = stored(credit.applications(spark, root))  # for the model, the scores and the master
    scores = credit.score_pending(credit.master(apps), *load_approval_model(spark, root, models, apps))
    segments = credit.credit_clusters(spark, root).select("id_cliente", "cluster")
    return apps.join(scores, "id_cliente", "left").join(segments, "id_cliente", "left")


def predicted_bands(master: DataFrame) -> DataFrame:
    """Predicted approval rate of the pending rows of ``master`` per band; rows without a band drop out of it."""
    pending = credit.with_bands(master.filter("estado = 'pending'")).withColumn(
        "edad_empleo", F.when(F.col("banda_edad").isNotNull() & F.col("tipo_empleo").isNotNull(),
                              F.concat_ws(" | ", "banda_edad", "tipo_empleo")))
    counts = credit.per_band(pending, {**credit.BAND_COLUMNS, "edad_empleo": "edad_empleo"},
                             F.count("*").alias("predichas"), F.count_if(F.col("predicted") == 1).alias("aprobadas_predichas"))
    return counts.withColumn("tasa_aprobacion", pct("aprobadas_predichas", "predichas"))


def credit_predicted_bands(spark: SparkSession, root: str, models: ModelStore | None = None) -> DataFrame:
    """Predicted approval rate of pending applications by age, score, income and employment bands."""
    apps = credit.applications(spark, root).select("id_cliente", "edad", "puntaje_crediticio", "ingresos_anuales", "tipo_empleo")
    return predicted_bands(apps.join(credit_score_pending(spark, root, models), "id_cliente"))


# ----------------------------------------------------------------- segments

def segment_quality(scaled: DataFrame, cols: list[str], fits: dict, costs: dict[int, float]) -> DataFrame:
    """One row per k: ``costo``, ``silhouette``, ``davies_bouldin`` and whether it is the chosen one (``elegido``)."""
    ks = sorted(fits)
    best, _ = ml.elbow(costs, ks)
    quality = ml.quality_of_each_k(scaled, cols, {k: fits[k][0] for k in ks})
    rows = [(k, float(costs[k]), *map(float, quality[k]), k == best) for k in ks]
    return scaled.sparkSession.createDataFrame(
        rows, "k int, costo double, silhouette double, davies_bouldin double, elegido boolean")


def credit_cluster_quality(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Cost, silhouette and Davies-Bouldin score of the applicant segments for every candidate k."""
    scaled, cols = credit.scaled_applicants(credit.applications(spark, root))
    scaled = stored(scaled.select(*cols))
    return segment_quality(scaled, cols, *ml.fit_each_k(scaled, cols, SEGMENT_KS, seed))


# ----------------------------------------------------------------- demand forecast

def _forecast(rows: pd.DataFrame, ceiling: float | None, h: int) -> pd.DataFrame:
    """The ``h`` months after the last row from the rows that are ``settled``."""
    rows = rows.sort_values("fecha_mes")
    last = int(np.flatnonzero(rows["settled"])[-1]) + 1 if rows["settled"].any() else len(rows)
    y = rows["value"].iloc[:last].astype(float).interpolate(limit_direction="both").fillna(0.0).to_numpy()
    ahead = len(rows) - last + h
    try:
        found = ts.auto_sarima(y, 12, ahead)
        value, error = found["forecast"], found["se"]
    except ValueError:  # too short for any model
        value, error = np.repeat(y[-1], ahead), np.std(y) * np.sqrt(np.arange(1, ahead + 1))
    value, low, high = (np.clip(x[-h:], 0.0, ceiling) for x in (value, value - ts.Z95 * error, value + ts.Z95 * error))
    months = ts.month_range(pd.Timestamp(rows["fecha_mes"].iloc[-1]) + pd.DateOffset(months=1), h)
    return pd.DataFrame({"measure": rows["measure"].iloc[0], "fecha_mes": months, "value": value, "lower": low, "upper": high})


def demand_forecast(summary: DataFrame, h: int = 6) -> DataFrame:
    """History of :func:`credit.approval_summary` stacked with a forecast of its three measures and 95 % bounds.

    Each measure has its own seasonal model. Approvals and their rate are fitted
    up to the last month of which half of the applications are decided. Months
    without applications count as zeros while fitting.
    """
    names = [name for name, *_ in DEMAND_MEASURES]
    waits, ceilings = ({m[0]: m[k] for m in DEMAND_MEASURES} for k in (1, 2))
    span = summary.agg(F.min("fecha_mes").alias("a"), F.max("fecha_mes").alias("b")).filter("a is not null")
    grid = span.select(F.explode(F.sequence("a", "b", F.expr("interval 1 month"))).alias("fecha_mes"))
    full = grid.join(summary, "fecha_mes", "left")
    settled = F.coalesce(F.col("solicitudes_revisadas") * 2 >= F.col("total_solicitudes"), F.lit(False))
    count = [F.coalesce(F.col(c), F.lit(0)).cast("double") for c in names[:2]]
    long = full.select("fecha_mes", F.inline(F.array(*[
        F.struct(F.lit(n).alias("measure"), v.alias("value"), (settled if waits[n] else F.lit(True)).alias("settled"))
        for n, v in zip(names, [*count, F.col(names[2])])])))
    found = long.groupBy("measure").applyInPandas(
        lambda rows: _forecast(rows, ceilings[rows["measure"].iloc[0]], h),
        "measure string, fecha_mes date, value double, lower double, upper double")
    wide = found.groupBy("fecha_mes").agg(*[
        F.max(F.when(F.col("measure") == n, F.col(c))).alias(n if c == "value" else f"{n}_{c}")
        for n in names for c in ("value", "lower", "upper")])
    history = summary.select("fecha_mes", F.lit("Histórico").alias("tipo_dato"), *[
        (F.col(n) if c == "value" else F.lit(None)).cast("double").alias(n if c == "value" else f"{n}_{c}")
        for n in names for c in ("value", "lower", "upper")])
    return history.unionByName(wide.withColumn("tipo_dato", F.lit("Pronóstico")))


def credit_demand_forecast(spark: SparkSession, root: str, h: int = 6) -> DataFrame:
    """Monthly applications, approvals and approval rate with their forecast for the next six months."""
    return demand_forecast(credit.approval_summary(spark, root), h)
