"""Parquet table store with snapshot versions, appended rows and run logs.

Parquet has no transactions, so a table is never overwritten while it may be
read. A table is its latest complete snapshot (``v=<n>``, written whole by
``replace``) plus the rows appended after that snapshot (``rows/after=<n>``,
written by ``add``). Inserts of unseen keys only append, so a large fact table
is never rewritten by a daily load; full rewrites (upserts, deletions) write
the next snapshot. Run histories (metrics, counts) are append-only logs. One
writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ------------------------------------------------------------------ file system
    def _fs(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _list(self, path: str) -> list[str]:
        p, fs = self._fs(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p)]

    def _complete(self, path: str) -> bool:
        p, fs = self._fs(path + "/_SUCCESS")
        return bool(fs.exists(p))

    # ------------------------------------------------------------------ snapshots
    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[int]:
        out = []
        for entry in self._list(self.table_dir(name)):
            if entry.startswith("v=") and entry[2:].isdigit() and self._complete(f"{self.table_dir(name)}/{entry}"):
                out.append(int(entry[2:]))
        return sorted(out)

    def current_path(self, name: str) -> str | None:
        v = self.versions(name)
        return f"{self.table_dir(name)}/v={v[-1]}" if v else None

    def _rows_dir(self, name: str) -> str:
        v = self.versions(name)
        return f"{self.table_dir(name)}/rows/after={v[-1] if v else 0}"

    def read(self, name: str, schema: str | T.StructType | None = None) -> DataFrame | None:
        """Latest snapshot plus rows appended after it (None, or an empty frame of ``schema``)."""
        path = self.current_path(name)
        base = self.spark.read.parquet(path) if path else None
        rows = self._rows_dir(name)
        if self._list(rows):
            extra = self.spark.read.parquet(rows)
            base = extra if base is None else base.unionByName(extra, allowMissingColumns=True)
        if base is None and schema is not None:
            return self.spark.createDataFrame([], schema)
        return base

    def add(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Append rows to table ``name`` (after its latest snapshot), optionally partitioned."""
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(self._rows_dir(name))

    def replace(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as the next snapshot version of ``name``; returns its path.

        Numbering skips every existing version folder, complete or not, so a write that
        died half-way (no ``_SUCCESS``) is never reused and stays invisible to readers.
        """
        taken = [int(e[2:]) for e in self._list(self.table_dir(name)) if e.startswith("v=") and e[2:].isdigit()]
        path = f"{self.table_dir(name)}/v={max(taken) + 1 if taken else 1}"
        df.write.mode("errorifexists").parquet(path)
        return path

    # ------------------------------------------------------------------ logs
    def append(self, name: str, df: DataFrame, run_ts: dt.datetime | None = None) -> None:
        """Append rows to the run-history table ``name``, stamped with ``run_ts``."""
        if run_ts is not None:
            df = df.withColumn("run_ts", F.lit(run_ts).cast("timestamp"))
        df.write.mode("append").parquet(f"{self.table_dir(name)}/log")

    def append_unseen(self, name: str, df: DataFrame, but: tuple[str, ...] = ("run_ts",)) -> None:
        """Append the rows that the run-history table doesn't hold yet, so a rerun adds nothing.

        Rows agree when all columns except ``but`` do, NULLs included.
        """
        known = self.read_log(name)
        if known is not None:
            known = known.select(*[F.col(c).alias("_known_" + c) for c in df.columns if c not in but])
            same = [F.col(c).eqNullSafe(F.col("_known_" + c)) for c in df.columns if c not in but]
            df = df.join(known.hint("merge"), same, "left_anti")  # the log grows, so it is never broadcast
        self.append(name, df)

    def read_log(self, name: str) -> DataFrame | None:
        path = f"{self.table_dir(name)}/log"
        if not self._list(path):
            return None
        return self.spark.read.parquet(path)


def first_per_key(batch: DataFrame, key: str, order: list[str] | None = None) -> DataFrame:
    """One row per key: the first in ``order`` (an aggregate, skew-safe)."""
    if not order:
        return batch.dropDuplicates([key])
    others = [c for c in batch.columns if c != key]
    picked = batch.groupBy(key).agg(F.min_by(F.struct(*others), F.struct(*order)).alias("_r"))
    return picked.select(key, *[F.col("_r." + c).alias(c) for c in others]).select(*batch.columns)


def insert_new(store: TableStore, name: str, batch: DataFrame, key: str,
               order: list[str] | None = None, partition_by: str | None = None) -> DataFrame:
    """Insert rows whose key is not stored yet; stored rows never change.

    The first copy of a repeated key in the batch wins (by ``order``). Only the
    new rows are appended (no rewrite of the stored table); they are returned.
    With ``partition_by`` (a column whose value never changes for a key, such as
    a sale's month) rows are stored partitioned by it and the stored keys are
    read only from the partitions present in the batch, so a daily load does not
    scan the whole history.
    """
    fresh = first_per_key(batch, key, order)
    stored = store.read(name)
    if stored is not None:
        keys = stored.select(key, *([partition_by] if partition_by else []))
        if partition_by:
            keys = keys.join(fresh.select(partition_by).distinct(), partition_by, "left_semi")
        fresh = fresh.join(keys.select(key), key, "left_anti")
    fresh = fresh.checkpoint()
    store.add(name, fresh, partition_by)
    return fresh


def replace_by_key(store: TableStore, name: str, batch: DataFrame, key: str) -> DataFrame:
    """Upsert: delete stored rows whose key is in ``batch``, then insert the batch."""
    stored = store.read(name)
    out = batch if stored is None else stored.join(batch.select(key), key, "left_anti").unionByName(
        batch, allowMissingColumns=True)
    path = store.replace(name, out)
    return store.spark.read.parquet(path)


def delete_with_archive(store: TableStore, name: str, archive: str, keys: DataFrame, key: str,
                        deleted_at: dt.datetime) -> DataFrame:
    """Move rows with the given keys to ``archive`` (stamped DeletedAt); keep the rest."""
    stored = store.read(name)
    gone = stored.join(keys.select(key).distinct(), key, "left_semi").withColumn(
        "DeletedAt", F.lit(deleted_at).cast("timestamp_ntz")).checkpoint()
    kept = stored.join(keys.select(key).distinct(), key, "left_anti")
    store.append(archive, gone)
    store.replace(name, kept)
    return gone


def evolve_schema(df: DataFrame, columns: dict[str, tuple[str, object]]) -> DataFrame:
    """Add missing columns with defaults: {name: (type, default)}."""
    out = df
    for c, (typ, default) in columns.items():
        if c not in out.columns:
            out = out.withColumn(c, F.lit(default).cast(typ))
    return out


def update_by_key(store: TableStore, name: str, changes: DataFrame, key: str, allowed: list[str],
                  stamp_col: str | None = "UpdatedAt", stamp=None) -> DataFrame:
    """Set allow-listed columns of stored rows from ``changes`` (matched by key) and stamp them.

    Columns outside ``allowed`` are never changed; the result is written as a new snapshot.
    """
    stored = store.read(name)
    upd = changes.select(key, *[F.col(c).alias("_new_" + c) for c in allowed]).withColumn("_hit", F.lit(True))
    joined = stored.join(upd, key, "left")
    cols = []
    for c in stored.columns:
        if c in allowed:
            cols.append(F.when(F.col("_hit"), F.col("_new_" + c)).otherwise(F.col(c)).alias(c))
        elif stamp_col and c == stamp_col:
            cols.append(F.when(F.col("_hit"), F.lit(stamp).cast(stored.schema[c].dataType)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    path = store.replace(name, joined.select(*cols))
    return store.spark.read.parquet(path)


def assign_ids(batch: DataFrame, start_after: int, order: list[str], id_col: str = "ID",
               code_col: str | None = None, prefix: str = "GR-", width: int = 8) -> DataFrame:
    """Number new rows after the stored maximum, in ``order``, with an optional padded code.

    Positions come from a range-partitioned rank (no single-partition window).
    """
    from ledgerline.operators.ordering import global_rank
    ranked = global_rank(batch, order, rank_col="_pos")
    out = ranked.withColumn(id_col, (F.lit(start_after) + F.col("_pos")).cast("long")).drop("_pos")
    if code_col:
        digits = F.col(id_col).cast("string")
        out = out.withColumn(code_col, F.concat(F.lit(prefix), F.when(F.length(digits) >= width, digits)
                                                .otherwise(F.lpad(digits, width, "0"))))
    return out


def reconcile_counts(frames: dict[str, DataFrame], keys: dict[str, str] | None = None) -> DataFrame:
    """Rows (and distinct keys) per named frame plus a total row, in one union of aggregates."""
    parts = []
    for name, df in frames.items():
        aggs = [F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")]
        aggs.append(F.count_distinct(keys[name]).alias("distinct_keys") if keys and name in keys
                    else F.lit(None).cast("long").alias("distinct_keys"))
        parts.append(df.agg(*aggs))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    total = out.agg(F.lit("ALL").alias("table_name"), F.sum("rows").alias("rows"),
                    F.sum("distinct_keys").alias("distinct_keys"))
    return out.unionByName(total)
