"""The staff master: every employee's record with working means, leaving risk and cluster.

Risk and cluster come from the tables that the attrition and clustering jobs
stored, so a report never trains a model of its own where a run exists.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import jobs, people
from ledgerline.session import scratch_path
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import Tables

RECORD = ("department", "first_name", "last_name", "gender", "age", "job_role", "location", "salary", "hire_date",
          "termination_date", "onleave_date", "performance_score", "shift_type", "status")
MEANS = ("avg_hours_worked", "avg_overtime_hours", "avg_satisfaction_score")


def with_risk(staff: DataFrame, predictions: DataFrame, clusters: DataFrame) -> DataFrame:
    """``staff`` with the stored prediction, risk level and cluster of each ``employee_id``.

    Everyone stays, with NULLs and 'No Risk' where nothing is stored. If rows of
    several runs are stored for an employee, the highest probability and the
    lowest cluster number count.
    """
    risk = predictions.groupBy("employee_id").agg(F.max(F.struct("probability", "predicted")).alias("_risk"))
    cluster = clusters.groupBy("employee_id").agg(F.min("cluster").alias("cluster"))
    probability = F.col("_risk.probability")
    return (staff.join(risk, "employee_id", "left").join(cluster, "employee_id", "left")
            .select(*staff.columns, F.col("_risk.predicted").alias("predicted_turnover"),
                    F.round(probability, 2).alias("turnover_probability"),
                    people.risk_level(probability).alias("turnover_risk_level"), "cluster"))


def headcount_full(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Every employee with means, leaving flag, stored leaving risk and stored cluster.

    ``store`` holds the tables of the attrition and clustering jobs; a job that
    has not stored anything there yet is run first.
    """
    store = store or TableStore(spark, scratch_path(spark, "staff", hashlib.sha256(root.encode()).hexdigest()[:12]))
    if store.read("attrition_predictions") is None:
        jobs.publish_attrition(spark, root, store, scratch_path(spark, "models", "attrition", unique=True))
    if store.read("staff_clusters") is None:
        jobs.publish_staff_clusters(spark, root, store)
    staff = people.headcount_of(Tables(spark, root), RECORD).select("employee_id", *RECORD[:-1], *MEANS, "status", "turnover")
    return with_risk(staff, store.read("attrition_predictions"), store.read("staff_clusters"))


def publish_headcount(spark: SparkSession, root: str, store: TableStore) -> int:
    """Replace the stored staff master; returns the rows written."""
    return spark.read.parquet(store.replace("headcount_full", headcount_full(spark, root, store))).count()
