"""Drop-folder ingestion of many files."""

import tempfile

from pyspark.sql import functions as F

from ledgerline.sources.store import TableStore
from ledgerline.streaming.drop_folder import ingest_drop_folder


def test_drop_files_are_not_listed_by_a_task_each(spark):
    run, files = tempfile.mkdtemp(prefix="feed-"), 3 * spark.sparkContext.defaultParallelism + 33
    feed = spark.range(files).select(  # customers made up for the test
        F.col("id").alias("cliente_id"), F.lit("Ana").alias("nombre"), F.lit("Altamar").alias("ciudad"),
        F.format_string("customer 2021-01-01 %d.xlsx", "id").alias("file_name"), F.lit(1).alias("row_in_file"))
    feed.withColumn("drop_file", F.col("file_name")).repartition(2).write.partitionBy("drop_file").parquet(f"{run}/drop")
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before, sc = spark.conf.get(key), spark.sparkContext
    sc.setJobGroup("drop files", "")
    try:
        master = ingest_drop_folder(spark, f"{run}/drop", TableStore(spark, f"{run}/store"), f"{run}/checkpoint", 1000)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert {r.file_name for r in master.collect()} == {r.file_name for r in feed.collect()}
    tracker = sc.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("drop files") for s in tracker.getJobInfo(j).stageIds]
    assert stages and max(s.numTasks for s in stages if s) <= sc.defaultParallelism
    assert spark.conf.get(key) == before
