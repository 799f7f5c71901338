"""Publishing jobs write their tables, and reruns change nothing."""

import os
import tempfile

from pyspark.sql import functions as F

from ledgerline.plans import jobs
from ledgerline.sources.store import TableStore


def test_report_and_master_jobs(spark, small_dir):
    store = TableStore(spark, tempfile.mkdtemp(prefix="jobs-"))
    assert jobs.publish_monthly_sales(spark, small_dir, store) > 0
    counts = jobs.publish_case_table(spark, small_dir, store)
    assert 0 < counts["rows_kept"] <= counts["rows_read"]
    master = jobs.publish_credit_master(spark, small_dir, store)
    assert master["rows_written"] == master["rows_read"] - master["duplicates"]
    assert store.read("credit_validation") is not None and store.read_log("credit_master_runs").count() == 1
    jobs.append_load_counts(spark, small_dir, store)
    jobs.append_load_counts(spark, small_dir, store)
    assert store.read_log("load_counts").select("run_ts").distinct().count() == 2


def test_register_jobs_are_idempotent(spark, small_dir):
    store = TableStore(spark, tempfile.mkdtemp(prefix="jobs-"))
    first = jobs.publish_waste_register(spark, small_dir, store)
    again = jobs.publish_waste_register(spark, small_dir, store)
    assert first["inserted"] > 0 and again == {"inserted": 0, "updated": 0}
    reg = store.read("waste_register")
    assert reg.count() == reg.select("ID").distinct().count() == first["inserted"]
    jobs.publish_waste_codes(spark, store)
    assert jobs.publish_waste_codes(spark, store) == 0
    codes = store.read("waste_register").filter(F.trim("Codigo") == "").count()
    assert codes == 0
    out = os.path.join(tempfile.mkdtemp(prefix="page-"), "page")
    assert jobs.export_register_page(spark, store, out, size=50) == 50
    assert spark.read.option("header", True).csv(out).count() == 50


def test_credit_cluster_job_writes_quality_and_profiles(spark, small_dir):
    store = TableStore(spark, tempfile.mkdtemp(prefix="jobs-"))
    n = jobs.publish_credit_clusters(spark, small_dir, store, ks=range(2, 5))
    quality = store.read_log("credit_cluster_quality").collect()
    chosen = [r for r in quality if r.elegido]
    assert n > 0 and len(chosen) == 1 and sorted(r.k for r in quality) == [2, 3, 4]
    assert all(-1 <= r.silhouette <= 1 and r.davies_bouldin > 0 and r.run_ts for r in quality)
    assert store.read("credit_cluster_profiles").count() == chosen[0].k


def test_sales_forecast_job_reconciles(spark, small_dir):
    store = TableStore(spark, tempfile.mkdtemp(prefix="jobs-"))
    counts = jobs.publish_sales_forecast(spark, small_dir, store)
    assert counts["reconciled"] and counts["rows_written"] > 0
    fc = store.read("sales_volume_forecast")
    assert fc.filter((F.col("origen") != "Historico") & ~((F.col("lower") <= F.col("m3"))
                                                          & (F.col("m3") <= F.col("upper")))).count() == 0


def test_attrition_job_logs_and_upserts(spark, small_dir):
    store = TableStore(spark, tempfile.mkdtemp(prefix="jobs-"))
    out = jobs.publish_attrition(spark, small_dir, store, os.path.join(tempfile.mkdtemp(prefix="model-"), "m"))
    assert out["grade"] in ("good", "acceptable", "poor")
    preds = store.read("attrition_predictions")
    assert preds.count() == preds.select("employee_id").distinct().count() > 0
    assert store.read("attrition_risk_summary").count() == 1


def test_delete_upsert_and_segment_jobs(spark, small_dir):
    store = TableStore(spark, tempfile.mkdtemp(prefix="jobs-"))
    jobs.publish_waste_register(spark, small_dir, store)
    before = store.read("waste_register").count()
    gone = jobs.publish_waste_deletes(spark, store)
    assert gone > 0 and store.read("waste_register").count() == before - gone
    assert jobs.publish_waste_deletes(spark, store) == 0
    n1 = jobs.publish_customer_upsert(spark, small_dir, store)
    assert jobs.publish_customer_upsert(spark, small_dir, store) == n1
    assert jobs.publish_customer_segments(spark, small_dir, store, ks=range(2, 4)) > 0
    assert store.read("segment_costs").filter("chosen").count() == 1


def test_overtime_forecast_job_logs_candidates(spark, small_dir):
    store = TableStore(spark, tempfile.mkdtemp(prefix="jobs-"))
    n = jobs.publish_overtime_forecast(spark, small_dir, store, boosted=False)
    fc = store.read("overtime_forecast")
    assert n == fc.count() > 0
    assert fc.filter(~((F.col("lower") <= F.col("yhat")) & (F.col("yhat") <= F.col("upper")))).count() == 0
    models = store.read_log("overtime_model_metrics").select("model").distinct().count()
    assert models == 4
    assert store.read("overtime_forecast_summary").count() == fc.select("department").distinct().count()


def test_staff_cluster_job_writes_pca_tables(spark, small_dir):
    store = TableStore(spark, tempfile.mkdtemp(prefix="jobs-"))
    n = jobs.publish_staff_clusters(spark, small_dir, store, ks=range(2, 5))
    var = store.read("staff_pca_variance").orderBy("component").collect()
    assert n > 0 and abs(var[-1].cumulative_share - 1.0) < 1e-9
    assert store.read("staff_cluster_costs").filter("chosen").count() == 1
