"""Publishing jobs: run a report or model and write its outputs to a table store.

The functions in the other plan modules return lazy DataFrames. These jobs are
the scheduled units that persist them: replace report tables with new
snapshots, append run metrics with the run time, upsert predictions by key,
keep validation side outputs, save fitted models, and return the counts they
wrote so a run can be reconciled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators import ml, smoothing
from ledgerline.plans import contact, credit, credit_master, people, sales, waste
from ledgerline.sources.models import ModelStore
from ledgerline.sources.store import TableStore, assign_ids, replace_by_key, update_by_key
from ledgerline.sources.tables import read_table


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def flat_columns_only(df: DataFrame) -> DataFrame:
    """Refuse vector, array, map and struct columns before a tabular sink."""
    bad = [f.name for f in df.schema.fields
           if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)) or "Vector" in type(f.dataType).__name__]
    if bad:
        raise ValueError(f"columns not storable in a flat table: {bad}")
    return df


def publish_monthly_sales(spark: SparkSession, root: str, store: TableStore, **params) -> int:
    """Replace the monthly sales table; returns the rows written."""
    df = sales.monthly_sales(spark, root, **params)
    path = store.replace("monthly_sales", df)
    return spark.read.parquet(path).count()


def publish_customer_profile(spark: SparkSession, root: str, store: TableStore, **params) -> int:
    path = store.replace("customer_profile", sales.customer_profile(spark, root, **params))
    return spark.read.parquet(path).count()


def publish_case_table(spark: SparkSession, root: str, store: TableStore, run_ts=None) -> dict:
    """Replace the prepared case table and log rows read and kept."""
    raw = read_table(spark, root, "support_cases")
    path = store.replace("cases_prepared", flat_columns_only(
        contact.prepare_cases(raw).withColumn("groups", F.array_join("groups", ","))))
    counts = {"rows_read": raw.count(), "rows_kept": spark.read.parquet(path).count()}
    store.append("cases_prepared_runs", spark.createDataFrame([counts]), run_ts or _now())
    return counts


def publish_credit_master(spark: SparkSession, root: str, store: TableStore, run_ts=None) -> dict:
    """Validation side table, replaced master and counts (rows read, duplicates, written)."""
    raw = read_table(spark, root, "credit_applications")
    apps = raw.dropDuplicates(["id_cliente"])
    store.replace("credit_validation", credit.master_violations(apps))
    path = store.replace("credit_master", credit.master(apps))
    read = raw.count()
    counts = {"rows_read": read, "duplicates": read - apps.count(), "rows_written": spark.read.parquet(path).count()}
    store.append("credit_master_runs", spark.createDataFrame([counts]), run_ts or _now())
    store.replace("approval_summary", credit.approval_summary(spark, root))
    return counts


def publish_approval_model(spark: SparkSession, root: str, store: TableStore, models: ModelStore, run_ts=None) -> int:
    """Train and save the approval model, append its hold-out metrics and replace its ROC table; returns the version."""
    version, metrics, scored = credit_master.save_approval_model(spark, root, models)
    rows = spark.createDataFrame([(k, float(v)) for k, v in metrics], "metric string, value double")
    store.append("credit_model_metrics", rows.withColumn("version", F.lit(version)), run_ts or _now())
    store.replace("credit_model_roc", ml.roc_points(scored, "label", "p"))
    return version


def publish_credit_scores(spark: SparkSession, root: str, store: TableStore, models: ModelStore) -> dict:
    """Score pending applications with the saved model; upsert predictions, replace summary, bands and master."""
    scored = credit_master.credit_score_pending(spark, root, models)
    replace_by_key(store, "credit_predictions", flat_columns_only(scored), "id_cliente")
    store.replace("credit_predicted_summary", credit.predicted_summary(scored, credit.credit_prepare(spark, root)))
    master = spark.read.parquet(store.replace("credit_scored_master", credit_master.credit_scored_master(spark, root, models)))
    store.replace("credit_predicted_bands", credit_master.predicted_bands(master))
    return {"applications": master.count(), "scored": master.filter(F.col("predicted").isNotNull()).count()}


def publish_credit_clusters(spark: SparkSession, root: str, store: TableStore, ks=range(2, 11), seed: int = 42,
                            run_ts=None) -> int:
    """Append quality per k with the training time; replace cluster profiles and assignments."""
    scaled, zcols = credit.scaled_applicants(credit.applications(spark, root))
    scaled = scaled.cache()
    fits, costs = ml.fit_each_k(scaled, zcols, list(ks), seed)
    store.append("credit_cluster_quality", credit_master.segment_quality(scaled, zcols, fits, costs), run_ts or _now())
    k, _ = ml.elbow(costs, list(ks))
    assigned = ml.assign_nearest(scaled, zcols, fits[k][0])
    store.replace("credit_cluster_profiles", ml.cluster_profile(assigned, "cluster", credit.NUMERIC_FEATURES,
                                                                label="solicitud_credito"))
    path = store.replace("credit_clusters", assigned.select("id_cliente", F.col("cluster").cast("int"),
                                                            F.lit(k).alias("k")))
    return spark.read.parquet(path).count()


def publish_credit_demand(spark: SparkSession, root: str, store: TableStore) -> int:
    """Replace the table of demand history and forecast; returns its rows."""
    return spark.read.parquet(store.replace("credit_demand", credit_master.credit_demand_forecast(spark, root))).count()


def publish_waste_register(spark: SparkSession, root: str, store: TableStore, stamp=None) -> dict:
    """Apply the change log to the stored register: add missing columns, insert unseen IDs,
    update allow-listed columns of edited ones, report both counts and the rejected edits."""
    log = read_table(spark, root, "waste_records")
    current = waste.current_register_of(log)
    current = current.withColumn("Codigo", F.coalesce("Codigo", F.lit(""))) \
        .withColumn("DeletedAt", F.lit(None).cast("timestamp_ntz"))
    stored = store.read("waste_register")
    if stored is None:
        path = store.replace("waste_register", current)
        inserted, updated = spark.read.parquet(path).count(), 0
    else:
        fresh = current.join(stored.select("ID"), "ID", "left_anti")
        changed = current.join(stored.select("ID", F.col("UpdatedAt").alias("_old")), "ID") \
            .filter(F.col("UpdatedAt").isNotNull() & (F.col("_old").isNull() | (F.col("UpdatedAt") > F.col("_old"))))
        updated = changed.count()
        if updated:
            update_by_key(store, "waste_register", changed, "ID", waste.EDITABLE[:-1] + ["UpdatedAt"], stamp_col=None)
        inserted = fresh.count()
        if inserted:
            store.add("waste_register", fresh)
    store.replace("waste_rejected_edits", waste.rejected_edits(log))
    return {"inserted": inserted, "updated": updated}


def publish_waste_codes(spark: SparkSession, store: TableStore) -> int:
    """Give stored register rows without a code their GR- code (update by key)."""
    codes = waste.assign_codes(store.read("waste_register"))
    n = codes.count()
    if n:
        update_by_key(store, "waste_register", codes, "ID", ["Codigo"], stamp_col=None)
    return n


def new_register_ids(store: TableStore, batch: DataFrame, order: list[str]) -> DataFrame:
    """IDs for new register rows continue from the stored maximum, with their GR- codes."""
    top = store.read("waste_register").agg(F.max("ID")).first()[0] or 0
    return assign_ids(batch, int(top), order, "ID", "Codigo")


def export_register_page(spark: SparkSession, store: TableStore, path: str, page: int = 1, size: int = 500,
                         **filters) -> int:
    """Filter, order and write one page of the stored register as a CSV file with a header."""
    reg = store.read("waste_register")
    rows = waste.register_page(waste.filter_register(reg, **filters), page, size)
    waste.export_page_csv(rows, path)
    return rows.count()


def append_load_counts(spark: SparkSession, root: str, store: TableStore, run_ts=None) -> DataFrame:
    """Append per-table load counts with the run time to the run-history table."""
    counts = sales.load_reconcile(spark, root)
    store.append("load_counts", counts, run_ts or _now())
    return counts


def publish_attrition(spark: SparkSession, root: str, store: TableStore, model_dir: str, run_ts=None) -> dict:
    """Grade and log the attrition model (minute stamp), upsert predictions, write the stayer-risk
    summary and save the model with its indicator levels."""
    model, threshold, metrics, scored = people.train_attrition(spark, root)
    grade = ml.grade_classifier(metrics["recall"], metrics["f1"], metrics["auc"])
    stamp = (run_ts or _now()).replace(second=0, microsecond=0)
    rows = [(k, round(float(v), 4)) for k, v in metrics.items()]
    store.append("attrition_metrics", spark.createDataFrame(rows, "metric string, value double")
                 .withColumn("grade", F.lit(grade)), stamp)
    preds = scored.select("employee_id", "probability",
                          (F.col("probability") >= F.lit(threshold)).cast("int").alias("predicted"),
                          people.risk_level(F.col("probability")).alias("risk_level"))
    replace_by_key(store, "attrition_predictions", preds, "employee_id")
    store.replace("attrition_risk_summary", people.attrition_risk_summary(scored))
    model.write().overwrite().save(model_dir)
    return {"grade": grade, **metrics}


def publish_sales_forecast(spark: SparkSession, root: str, store: TableStore, run_ts=None) -> dict:
    """Replace the volume forecast table, append per-run counts, and reconcile rows written with
    rows expected (history rows + 12 per scenario for every series with enough history)."""
    hist = sales.monthly_sales(spark, root).cache()
    fc = sales.volume_forecast_of(hist, sales.scenario_inputs_of(hist))
    path = store.replace("sales_volume_forecast", fc.filter(F.col("mes").isNotNull()))
    written = spark.read.parquet(path).count()
    series_ok = fc.filter(F.col("origen").isin("Forecast 1", "Forecast 2")).select("serie").distinct().count()
    expected = hist.count() + series_ok * 2 * 12
    counts = {"rows_written": written, "rows_expected": expected, "series_forecast": series_ok,
              "reconciled": written == expected}
    store.append("sales_forecast_runs", spark.createDataFrame([counts]), run_ts or _now())
    return counts


def publish_waste_deletes(spark: SparkSession, store: TableStore, keys: DataFrame | None = None,
                          deleted_at=None) -> int:
    """Archive the selected register rows (default: NULL or zero quantity) with a deletion stamp and
    keep the rest as the next snapshot; deleting the same keys again archives nothing."""
    from ledgerline.sources.store import delete_with_archive
    reg = store.read("waste_register")
    keys = keys if keys is not None else waste.delete_keys_default(reg)
    gone = delete_with_archive(store, "waste_register", "waste_archive", keys, "ID",
                               deleted_at or dt.datetime(2025, 1, 1))
    return gone.count()


def publish_customer_upsert(spark: SparkSession, root: str, store: TableStore) -> int:
    """Replace stored customers by key with their latest accepted feed row (new snapshot)."""
    current = sales.upsert_customers(read_table(spark, root, "drink_customers"))
    out = replace_by_key(store, "customers_current", current, "cliente_id")
    return out.count()


def publish_customer_segments(spark: SparkSession, root: str, store: TableStore, ks=range(2, 9), seed: int = 42,
                              run_ts=None) -> int:
    """Cost and quality per k, cluster profiles, and assignments stamped with the run time."""
    prof = sales.customer_profile(spark, root)
    cols = sales.PROFILE_FEATURES
    feats = prof.select("cliente_id", *[F.col(c).cast("double").alias(c) for c in cols])
    means = feats.agg(*[F.avg(c).alias(c) for c in cols]).first()
    feats = feats.fillna({c: means[c] for c in cols if means[c] is not None})
    scaled, scaler = ml.standardize(feats, cols, "_z")
    zcols = [c + "_z" for c in cols]
    scaled = scaled.withColumn("_rid", F.col("cliente_id")).cache()
    fits, costs = ml.fit_each_k(scaled, zcols, list(ks), seed)
    k, ratios = ml.elbow(costs, list(ks))
    centers, quality = fits[k][0], ml.quality_of_each_k(scaled, zcols, {kk: fit[0] for kk, fit in fits.items()})
    assigned = ml.assign_nearest(scaled, zcols, centers)
    store.replace("segment_costs", spark.createDataFrame(
        [(kk, float(costs[kk]), float(ratios[kk]), kk == k, *quality[kk]) for kk in ks],
        "k int, cost double, cost_ratio double, chosen boolean, silhouette double, davies_bouldin double"))
    store.replace("segment_scaler", spark.createDataFrame([(c, m, s) for c, (m, s) in scaler.items()],
                                                          "feature string, mean double, sd double"))
    store.replace("segment_centres", spark.createDataFrame(
        [(i, *map(float, c)) for i, c in enumerate(centers)], ["cluster"] + zcols))
    store.replace("segment_profiles", ml.cluster_profile(assigned, "cluster", cols))
    stamped = assigned.select("cliente_id", F.col("cluster").cast("int"), F.lit(k).alias("k"),
                              F.lit(run_ts or _now()).cast("timestamp").alias("run_ts"))
    path = store.replace("segment_assignments", stamped)
    return spark.read.parquet(path).count()


def publish_overtime_forecast(spark: SparkSession, root: str, store: TableStore, run_ts=None,
                              boosted: bool = True) -> int:
    """Append every candidate's backtest metrics with the run time, and replace the forecast table, its
    summary per department and the residuals of the chosen models."""
    scored = people.overtime_candidates(spark, root, boosted=boosted).checkpoint()
    metrics = scored.groupBy("department", "model").agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in ("folds", "rmse", "mae", "mape", "smape", "mase", "composite")])
    store.append("overtime_model_metrics", metrics, run_ts or _now())
    forecast = people.choose_overtime_forecast(scored)
    path = store.replace("overtime_forecast", forecast)
    written = spark.read.parquet(path)
    store.replace("overtime_forecast_summary", people.forecast_summaries(written))
    store.replace("overtime_residuals", people.overtime_residuals_of(people.overtime_monthly_series(spark, root), written))
    return written.count()


def publish_overtime_smoothing(spark: SparkSession, root: str, store: TableStore, h: int = 12) -> int:
    """Replace the scores of all smoothing forms, and the selected ones refitted to whole series with their forecast."""
    search = people.overtime_smoothing_search(spark, root)
    scores = spark.read.parquet(store.replace("overtime_smoothing_forms", search))
    refit = smoothing.refit_selected(people.overtime_monthly_series(spark, root), scores, "department", "month_start",
                                     "cleaned", h)
    store.replace("overtime_smoothing_forecast", refit)
    return scores.count()


def publish_staff_clusters(spark: SparkSession, root: str, store: TableStore, ks=range(2, 9), seed: int = 42) -> int:
    """Explained variance and loadings per component, silhouette and grade of the chosen k,
    cost per k, and the assignments."""
    assigned, k, explained, loadings, table, pcols = people.staff_cluster_model(spark, root, ks, seed)
    store.replace("staff_pca_variance", spark.createDataFrame(
        explained, "component int, variance_share double, cumulative_share double"))
    store.replace("staff_pca_loadings", spark.createDataFrame(loadings, "component int, feature string, loading double"))
    quality = ml.cluster_quality(assigned, pcols)
    sil = quality["silhouette"]
    grade = "good" if sil is not None and sil >= 0.5 else "acceptable" if sil is not None and sil >= 0.3 else "poor"
    store.replace("staff_cluster_costs", spark.createDataFrame(
        [(kk, cost, score, chosen, sil if chosen else None, grade if chosen else None)
         for kk, cost, score, chosen in table],
        "k int, cost double, drop_ratio double, chosen boolean, silhouette double, grade string"))
    path = store.replace("staff_clusters", assigned.select("employee_id", F.col("cluster").cast("int"),
                                                           F.lit(k).alias("k")))
    return spark.read.parquet(path).count()
