"""Tables merged by key: a batch rewrites only the buckets that hold its keys.

Rows lie in buckets by a hash of their key. A merge reads the touched buckets,
writes them anew beside the old ones and then commits an index that names the
folder of every bucket. The cost follows the batch, not the table, and readers
of an earlier index keep what they see. A merge that dies before its commit
leaves nothing visible. One writer per table is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.store import TableStore

BUCKET = "key_bucket"


class KeyedTable:
    """Table ``name`` of ``store`` in buckets by ``key``.

    ``buckets`` is fixed when the table is first written; choose it so that one
    bucket holds a few hundred megabytes at most.
    """

    def __init__(self, store: TableStore, name: str, key: str, buckets: int = 64):
        self.store, self.key = store, key
        self.index, self.data = f"{name}/index", f"{store.table_dir(name)}/data"
        self._places, self.buckets = {}, buckets
        self._load()

    def _load(self) -> None:
        rows = self.store.read(self.index)
        for r in rows.collect() if rows is not None else []:  # one row per bucket
            self.buckets = r.buckets
            self._places[r.bucket] = r.version

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def buckets_of(self, rows: DataFrame) -> set[int]:
        """Numbers of the buckets that hold, or would hold, the keys of ``rows``."""
        return {r[0] for r in rows.select(self._bucket()).distinct().collect()}

    def read(self, buckets: set[int] | None = None) -> DataFrame | None:
        """All rows, or those of some ``buckets``; None where nothing is stored."""
        paths = [f"{self.data}/v={version}/{BUCKET}={bucket}" for bucket, version in sorted(self._places.items())
                 if buckets is None or bucket in buckets]
        return self.store.spark.read.option("mergeSchema", "true").parquet(*paths) if paths else None

    def replace(self, rows: DataFrame, buckets: set[int]) -> None:
        """Make ``rows`` the whole content of ``buckets``; the others stay as they are."""
        if not buckets:
            return
        taken = [int(e[2:]) for e in self.store._list(self.data) if e.startswith("v=")]
        version = max(taken, default=0) + 1
        folder = f"{self.data}/v={version}"
        rows.withColumn(BUCKET, self._bucket()).hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(folder)
        written = {int(e.split("=")[1]) for e in self.store._list(folder) if e.startswith(BUCKET)}
        if not written <= buckets:
            raise ValueError(f"rows belong to other buckets than those replaced: {sorted(written - buckets)}")
        places = {b: v for b, v in self._places.items() if b not in buckets} | dict.fromkeys(written, version)
        index = self.store.spark.createDataFrame([(b, v, self.buckets) for b, v in places.items()],
                                                 "bucket int, version int, buckets int")
        self.store.replace(self.index, index.coalesce(1))
        self._places = places


def upsert(table: KeyedTable, batch: DataFrame) -> set[int]:
    """Put each row of ``batch`` in place of the stored rows with its key; returns the rewritten buckets.

    A key's rows in the batch are all kept, so pass one row per key where the
    table shall have one. Rows with a NULL key are added and replace nothing.
    """
    touched = table.buckets_of(batch)
    stored = table.read(touched)
    if stored is not None:
        batch = stored.join(batch.select(table.key), table.key, "left_anti").unionByName(batch, allowMissingColumns=True)
    table.replace(batch, touched)
    return touched
