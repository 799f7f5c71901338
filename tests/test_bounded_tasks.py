"""Counts and ranks whose tasks hold little more than their share of the rows."""

from pyspark.sql import functions as F
from ledgerline.operators.ordering import global_rank


def test_rank_keeps_rows_in_their_ranges(spark):
    rows = spark.range(4000).select("id", (F.col("id") % 3).alias("g"), F.xxhash64("id").alias("v"))
    ranked = global_rank(rows, ["v"], by="g", num_partitions=12)
    found = ranked.withColumn("at", F.spark_partition_id()).collect()
    for g in range(3):
        own = sorted((r for r in found if r.g == g), key=lambda r: r.v)
        assert [r["rank"] for r in own] == list(range(1, len(own) + 1))
    sizes = [sum(r.at == k for r in found) for k in {r.at for r in found}]
    assert len(sizes) == 12 and max(sizes) < 2 * 4000 / 12
