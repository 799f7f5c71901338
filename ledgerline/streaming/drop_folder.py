"""Customer drop-folder ingestion with Structured Streaming.

Files land in a folder; each run picks up the files not seen before (the
stream checkpoint records them), checks the columns, quarantines rows of
files without a date in their name and merges accepted rows into the customer
master. The master keeps, per customer, the first accepted row in (file date,
file name, row) order. Because that is a minimum over all rows ever seen, the
result does not depend on how files are split into micro-batches, a replayed
file changes nothing, and a restart from the checkpoint inserts no customer
twice. The master lies in buckets by customer, and a batch rewrites only those
it touches. ``trigger(availableNow=True)`` processes what is there and stops, the
streaming form of a daily poll.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import listing_by_cores
from ledgerline.sources.keyed import KeyedTable
from ledgerline.sources.store import TableStore

FEED_SCHEMA = ("cliente_id bigint, nombre string, email string, edad int, genero string, ciudad string, "
               "fecha_alta date, file_name string, row_in_file int")
MASTER_COLUMNS = ["cliente_id", "nombre", "email", "edad", "genero", "ciudad", "fecha_alta", "file_name"]
REQUIRED = ["cliente_id", "nombre", "ciudad", "file_name", "row_in_file"]
DATE_IN_NAME = r"(\d{4}-\d{2}-\d{2})"


def _with_file_date(df: DataFrame) -> DataFrame:
    raw = F.regexp_extract("file_name", DATE_IN_NAME, 1)
    return df.withColumn("file_date", F.when(raw != "", F.try_to_date(raw, "yyyy-MM-dd")))


def first_rows(rows: DataFrame) -> DataFrame:
    """Each customer's first row in (file date, file name, row) order."""
    cols = [c for c in MASTER_COLUMNS if c != "cliente_id"] + ["file_date", "row_in_file"]
    first = F.min_by(F.struct(*cols), F.struct("file_date", "file_name", "row_in_file"))
    return rows.groupBy("cliente_id").agg(first.alias("_r")).select("cliente_id", *[F.col("_r." + c).alias(c) for c in cols])


def merge_batch(batch: DataFrame, store: TableStore, batch_id: int, master: str = "customer_master") -> dict:
    """Merge one micro-batch into the master; returns (read, inserted, skipped, quarantined) counts."""
    missing = [c for c in REQUIRED if c not in batch.columns]
    if missing:
        raise ValueError(f"feed batch {batch_id} lacks required columns {missing}")
    dated = _with_file_date(batch).cache()
    bad = dated.filter(F.col("file_date").isNull())
    store.append_unseen(f"{master}_quarantine", bad.drop("file_date").withColumn("batch_id", F.lit(batch_id)), but=("batch_id",))
    firsts = first_rows(dated.filter(F.col("file_date").isNotNull()))
    table = KeyedTable(store, master, "cliente_id")
    touched = table.buckets_of(firsts)
    stored = table.read(touched)
    # merged, as a broadcast would bring the stored keys to the driver with every batch
    inserted = firsts if stored is None else firsts.join(stored.select("cliente_id").hint("merge"), "cliente_id", "left_anti")
    counts = {"batch_id": batch_id, "rows_read": dated.count(), "inserted": inserted.count(), "quarantined": bad.count()}
    counts["skipped"] = counts["rows_read"] - counts["quarantined"] - counts["inserted"]
    table.replace(firsts if stored is None else first_rows(stored.select(*firsts.columns).unionByName(firsts)), touched)
    store.append(f"{master}_batches", batch.sparkSession.createDataFrame([counts]))
    dated.unpersist()
    return counts


def ingest_drop_folder(spark: SparkSession, folder: str, store: TableStore, checkpoint: str,
                       max_files_per_trigger: int = 50, archive_dir: str | None = None,
                       master: str = "customer_master") -> DataFrame:
    """Process every file now in ``folder`` (files already seen are skipped) and return the master.

    With ``archive_dir`` each file is moved there after the batch that read it
    is committed.
    """
    reader = (spark.readStream.schema(FEED_SCHEMA)
              .option("recursiveFileLookup", "true")
              .option("maxFilesPerTrigger", max_files_per_trigger))
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    with listing_by_cores(spark):
        stream = reader.parquet(folder)
        query = (stream.writeStream
                 .foreachBatch(lambda df, bid: merge_batch(df, store, bid, master))
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()
        out = KeyedTable(store, master, "cliente_id").read()
    if out is None:
        return spark.createDataFrame([], ", ".join(FEED_SCHEMA.split(", ")[:-1]))
    return out.select(*MASTER_COLUMNS)


def stamp() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
