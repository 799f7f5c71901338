"""Spark session defaults and the shared scratch location.

Jobs never pick a machine-local folder on their own: intermediate tables,
checkpoints and model files go under ``spark.checkpoint.dir``, which a cluster
points at shared storage. Only when that setting is absent (a laptop or a test
run) is a fresh folder made in its place, on Hadoop's default file system.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app: str = "ledgerline",
                shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Return the active session, or build one with the library's defaults."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job tables: ``spark.checkpoint.dir``.

    When the session has no checkpoint directory, one is made under
    ``hadoop.tmp.dir`` on the default file system and registered, so later calls
    agree on it. On a cluster that is a store all executors share.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        hadoop = spark.sparkContext._jsc.hadoopConfiguration()
        base = hadoop.get("hadoop.tmp.dir") or "/tmp"
        place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{base}/ledgerline-{uuid.uuid4().hex[:12]}")
        root = place.getFileSystem(hadoop).makeQualified(place).toString()
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


@contextmanager
def listing_by_cores(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark lists many files or folders with a task per core at most.

    By default it takes a task for each path, and the results of all of them go
    to the driver.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def scratch_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path under :func:`scratch_root`; ``unique`` appends a fresh run id."""
    segs = list(parts)
    if unique:
        segs.append(uuid.uuid4().hex[:12])
    return os.path.join(scratch_root(spark), *segs)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once under :func:`scratch_root` and read back, for results that several steps share."""
    path = scratch_path(df.sparkSession, "stored", unique=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
