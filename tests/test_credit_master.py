"""Stored approval model, credit master, segment quality and demand forecast, on a small data set and made-up rows."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from ledgerline.operators import ml
from ledgerline.plans import credit, credit_master, jobs
from ledgerline.sources.models import ModelStore
from ledgerline.sources.store import TableStore


@pytest.fixture(scope="module")
def models(spark, small_dir, tmp_path_factory):
    store = ModelStore(spark, str(tmp_path_factory.mktemp("models")))
    credit_master.save_approval_model(spark, small_dir, store)
    return store


def test_scoring_loads_the_model_and_never_trains(spark, small_dir, models, monkeypatch):
    def no_training(*_):
        raise AssertionError("trained again")

    monkeypatch.setattr(credit, "train_logistic", no_training)
    _, settings = models.load(credit_master.APPROVAL_MODEL)
    rows = credit_master.credit_score_pending(spark, small_dir, models).collect()
    assert {r.estado for r in rows} == {"pending", "evaluated"}
    for r in rows:
        p = r.probabilidad_aprobacion
        assert (p is not None) == (r.estado == "pending")
        if p is not None:
            assert r.predicted == (p >= settings["threshold"])
            assert math.isclose(r.probabilidad_prediccion, p if r.predicted else 1 - p)


def test_half_saved_versions_are_never_loaded(spark, small_dir, models):
    model, settings = models.load(credit_master.APPROVAL_MODEL)
    model.save(models._path("other", 1) + "/model")  # died before its settings were written
    assert models.load("other") is None and models.save("other", model, {"threshold": 0.25}) == 2
    assert models.load("other")[1]["threshold"] == 0.25 and models.load("other", 1) is None


def test_master_and_bands(spark, small_dir, models, tmp_path):
    store = TableStore(spark, str(tmp_path))
    counts = jobs.publish_credit_scores(spark, small_dir, store, models)
    apps = credit.applications(spark, small_dir)
    master = store.read("credit_scored_master")
    assert counts["applications"] == apps.count() == master.select("id_cliente").distinct().count()
    assert master.filter("cluster is null or (estado = 'pending') <> (predicted is not null)").count() == 0
    bands = store.read("credit_predicted_bands").collect()
    pending = master.filter("estado = 'pending'").collect()
    total = {d: sum(b.predichas for b in bands if b.dimension == d) for d in ("edad", "edad_empleo")}
    assert total == dict.fromkeys(total, len(pending))
    for b in bands:
        assert math.isclose(b.tasa_aprobacion, 100 * b.aprobadas_predichas / b.predichas)
        if b.dimension == "edad":
            crossed = [x for x in bands if x.dimension == "edad_empleo" and x.band.startswith(b.band + " | ")]
            assert sum(x.predichas for x in crossed) == b.predichas


def test_quality_of_every_k_equals_all_pairs(spark):
    rng = random.Random(1)
    points = [(rng.gauss(cx, 1), rng.gauss(cy, 1)) for cx, cy in ((0, 0), (6, 0), (3, 5)) for _ in range(20)] + [(40.0, 40.0)]
    table = spark.createDataFrame(points, "x double, y double")
    fits, _ = ml.fit_each_k(table, ["x", "y"], [2, 3, 4])
    found = ml.quality_of_each_k(table, ["x", "y"], {k: c for k, (c, _) in fits.items()})
    x = np.array(points)
    for k, (centres, _) in fits.items():
        own = np.array([int(np.argmin([((p - c) ** 2).sum() for c in centres])) for p in x])
        square = ((x[:, None] - x[None]) ** 2).sum(axis=2)
        scores = []
        for i, c in enumerate(own):
            if (own == c).sum() == 1:
                scores.append(0.0)
                continue
            a = square[i][own == c].sum() / ((own == c).sum() - 1)
            b = min(square[i][own == o].mean() for o in set(own) - {c})
            scores.append((b - a) / max(a, b))
        spread = [np.linalg.norm(x[own == c] - centres[c], axis=1).mean() for c in range(len(centres))]
        worst = [max((spread[i] + spread[j]) / math.dist(centres[i], centres[j]) for j in range(len(centres)) if j != i)
                 for i in range(len(centres))]
        assert math.isclose(found[k][0], np.mean(scores), abs_tol=1e-9) and math.isclose(found[k][1], np.mean(worst), rel_tol=1e-9)


def test_quality_names_the_k_that_the_segments_use(spark, small_dir):
    rows = credit_master.credit_cluster_quality(spark, small_dir).orderBy("k").collect()
    used = credit.credit_clusters(spark, small_dir).first().k
    assert [r.k for r in rows] == list(range(2, 11)) and [r.k for r in rows if r.elegido] == [used]
    assert all(a.costo > b.costo for a, b in zip(rows, rows[1:]))
    assert all(r.silhouette is not None and r.davies_bouldin is not None for r in rows)


def test_demand_forecast_waits_for_decisions(spark):
    months = [dt.date(2021 + k // 12, k % 12 + 1, 1) for k in range(40)]
    rows = [(m, 100 + k, 100 + k, 60, 60 / (100 + k) * 100) for k, m in enumerate(months) if k != 7]
    rows[-2:] = [(months[-2], 138, 10, 1, 10.0), (months[-1], 139, 0, 0, None)]  # hardly decided yet
    summary = spark.createDataFrame(rows, "fecha_mes date, total_solicitudes long, solicitudes_revisadas long, "
                                          "solicitudes_aprobadas long, tasa_aprobacion double")
    out = credit_master.demand_forecast(summary).orderBy("fecha_mes").collect()
    past, later = ([r for r in out if r.tipo_dato == t] for t in ("Histórico", "Pronóstico"))
    assert len(past) == 39 and all(r.total_solicitudes_lower is None for r in past)
    assert [r.fecha_mes for r in later] == [dt.date(2024, m, 1) for m in range(5, 11)]
    for r in later:
        for name, *_ in credit_master.DEMAND_MEASURES:
            assert 0 <= r[name + "_lower"] <= r[name] <= r[name + "_upper"]
        assert r.tasa_aprobacion_upper <= 100 and r.solicitudes_aprobadas > 30
    assert credit_master.demand_forecast(summary.limit(0)).count() == 0


def test_demand_of_the_small_data_set(spark, small_dir):
    out = credit_master.credit_demand_forecast(spark, small_dir)
    assert out.filter("tipo_dato = 'Pronóstico'").count() == 6
    assert out.count() == 6 + credit.approval_summary(spark, small_dir).count()


def test_scored_master_prepares_applications_once_besides_the_segments(spark, small_dir, models, monkeypatch):
    prepared, calls = credit.applications, []
    segments = {r.id_cliente: r.cluster for r in credit.credit_clusters(spark, small_dir).collect()}
    monkeypatch.setattr(credit, "applications", lambda *given: calls.append(given) or prepared(*given))
    rows = credit_master.credit_scored_master(spark, small_dir, models).collect()
    assert len(calls) == 2 and len(rows) == len(segments)
    assert {r.id_cliente: r.cluster for r in rows} == segments
