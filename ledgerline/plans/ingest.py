"""Batch ingestion jobs: curated sales load and the daily people load.

Both follow the same pattern: read with an explicit schema, check required
columns, quarantine bad rows with a reason, keep the first copy of each key,
insert only keys not stored yet (so a rerun inserts nothing) and report the
counts to a run-history table. Targets live in a :class:`TableStore` under the
shared scratch location unless the caller passes another root.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.joins import check_references
from ledgerline.plans.sales import sale_lines
from ledgerline.session import scratch_path
from ledgerline.sources.store import TableStore, first_per_key, insert_new
from ledgerline.sources.tables import KEYS, SCHEMAS, read_table, table_path

REQUIRED = {
    "employees": ["employee_id", "department", "status", "hire_date"],
    "time_entries": ["entry_id", "employee_id", "work_date", "overtime_hours"],
    "staff_surveys": ["survey_id", "employee_id", "survey_date"],
    "drink_sales": ["venta_id", "fecha", "cliente_id", "producto_id", "cantidad", "loaded_at"],
}


class MissingColumns(ValueError):
    pass


def check_columns(df: DataFrame, name: str) -> DataFrame:
    missing = [c for c in REQUIRED.get(name, []) if c not in df.columns]
    if missing:
        raise MissingColumns(f"{name} lacks required columns {missing}")
    return df


def checked_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The typed table, after a look at the columns that its files really have."""
    check_columns(spark.read.parquet(table_path(root, name)), name)
    return read_table(spark, root, name)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


# --------------------------------------------------------------------------- sales

def sales_rejects(batch: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid lines, quarantined lines with ``reason``)."""
    known = products.select("producto_id").distinct().withColumn("_known", F.lit(True))
    flagged = batch.join(known, "producto_id", "left")
    reason = (F.when(F.col("cantidad").isNull(), "cantidad_null")
              .when(F.col("cantidad") < 0, "cantidad_negative")
              .when(F.col("_known").isNull(), "unknown_product"))
    flagged = flagged.withColumn("reason", reason).drop("_known")
    cols = batch.columns
    return (flagged.filter(F.col("reason").isNull()).select(*cols),
            flagged.filter(F.col("reason").isNotNull()).select(*cols, "reason"))


def load_sales(spark: SparkSession, batch: DataFrame, products: DataFrame, store: TableStore,
               run_ts: dt.datetime | None = None) -> dict:
    """Load one delivery into the curated sales table; returns the counts reported."""
    check_columns(batch, "drink_sales")
    run_ts = run_ts or _now()
    valid, rejected = sales_rejects(batch, products)
    rejected = rejected.withColumn("run_ts", F.lit(run_ts))
    store.append_unseen("sales_quarantine", rejected)
    # the curated table is partitioned by sale month, which a sale never changes, so the
    # "already stored?" check reads only the months present in this delivery
    lines = sale_lines(valid).withColumn("sale_month", F.trunc("fecha", "month"))
    fresh = insert_new(store, "sales_curated", lines, "venta_id", partition_by="sale_month")
    counts = batch.agg(F.count(F.lit(1)).alias("read"), F.count_distinct("venta_id").alias("keys")).first()
    report = {"rows_read": counts["read"], "inserted": fresh.count(),
              "duplicate": counts["read"] - counts["keys"], "rejected": rejected.count()}
    store.append("sales_load_runs", spark.createDataFrame([report]), run_ts)
    return report


def sales_daily_load(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Run the daily load of all delivered lines into a curated table and return that table."""
    store = TableStore(spark, store_root or scratch_path(spark, "sales_daily_load", unique=True))
    load_sales(spark, checked_table(spark, root, "drink_sales"), read_table(spark, root, "drink_products"), store)
    return store.read("sales_curated").select(*[c.split()[0] for c in SCHEMAS["drink_sales"].split(", ")])


# --------------------------------------------------------------------------- people

def load_people(spark: SparkSession, batches: dict[str, DataFrame], store: TableStore,
                run_ts: dt.datetime | None = None) -> DataFrame:
    """Load employees, then time entries and surveys of loaded employees.

    Keys not yet stored are inserted (first copy wins); child rows whose
    employee is not among the loaded employees are quarantined as orphans.
    Returns one count row per table (rows_read, duplicates, orphans, inserted).
    """
    run_ts = run_ts or _now()
    for name, df in batches.items():
        check_columns(df, name)
    rows = []
    emp = batches["employees"]
    emp_new = insert_new(store, "employees", emp, KEYS["employees"])
    e_counts = emp.agg(F.count(F.lit(1)).alias("r"), F.count_distinct("employee_id").alias("k")).first()
    rows.append(("employees", e_counts["r"], e_counts["r"] - e_counts["k"], 0, emp_new.count()))
    parents = store.read("employees").select("employee_id")
    for name in ("time_entries", "staff_surveys"):
        child = batches[name]
        key = KEYS[name]
        kept, orphans = check_references(first_per_key(child, key), parents, "employee_id")
        store.append_unseen(f"{name}_orphans", orphans.withColumn("run_ts", F.lit(run_ts)))
        new = insert_new(store, name, kept, key)
        c = child.agg(F.count(F.lit(1)).alias("r"), F.count_distinct(key).alias("k")).first()
        rows.append((name, c["r"], c["r"] - c["k"], orphans.count(), new.count()))
    report = spark.createDataFrame(rows, "table_name string, rows_read bigint, duplicates bigint, orphans bigint, "
                                         "inserted bigint")
    store.append("people_load_runs", report, run_ts)
    return report


def hr_ingest(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Daily people ingest into a fresh store; returns the per-table counts."""
    store = TableStore(spark, store_root or scratch_path(spark, "hr_ingest", unique=True))
    batches = {n: checked_table(spark, root, n) for n in ("employees", "time_entries", "staff_surveys")}
    report = load_people(spark, batches, store)
    return spark.createDataFrame(report.collect(), report.schema)
