"""Global order without a single-partition window.

A rank over a whole table (or over a few large groups) is computed the way a
distributed sort works: range-partition on the ordering columns, number rows
inside each partition, and add the row counts of all earlier partitions. Only
one count per partition reaches the driver. The range-partitioned data is
checkpointed first so that both passes see the same partition boundaries. Rows
are numbered where the range partitioning put them: dealing the ranges out
again by hash would pile several on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import scratch_root


def global_rank(df: DataFrame, order_cols: list[str], by: str | None = None,
                rank_col: str = "rank", num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based position in ``order_cols`` order, restarting per ``by`` group.

    Ties get distinct consecutive positions in an arbitrary but fixed order.
    """
    spark = df.sparkSession
    scratch_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "8"))
    keys = ([by] if by else []) + list(order_cols)
    ranged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_at", F.monotonically_increasing_id())  # consecutive within a partition
                .checkpoint())
    group_cols = ["_pid"] + ([by] if by else [])
    counts = ranged.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_at").alias("_first"))
    prior = Window.partitionBy(*([by] if by else [])).orderBy("_pid") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, "_first", F.coalesce(F.sum("_cnt").over(prior), F.lit(0)).alias("_off"))
    return (ranged.join(F.broadcast(offsets), group_cols, "inner")
            .withColumn(rank_col, F.col("_off") + F.col("_at") - F.col("_first") + 1)
            .drop("_pid", "_at", "_first", "_off"))


def running_totals(df: DataFrame, order: list, sums: list[str], by: tuple[str, ...] = (),
                   needed: F.Column | None = None) -> DataFrame:
    """Add ``upto_<c>`` and ``all_<c>`` for each column in ``sums``: its total up to and with the row, and in its group.

    Rows are taken in ``order`` (names or sort columns) within ``by``. Each range
    of rows is summed on its own and then raised by the total of the ranges
    before it, so no task holds a group. ``needed`` may leave out whole ranges;
    it can use ``before_<c>``, ``here_<c>`` and ``all_<c>`` of a range.
    """
    scratch_root(df.sparkSession)
    ranged = (df.repartitionByRange(*by, *order)
              .withColumn("_range", F.struct(F.spark_partition_id().alias("at"), *by)).checkpoint())
    group = [F.col(f"_range.{c}") for c in by]
    earlier = Window.partitionBy(*group).orderBy("_range.at").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("_range").agg(*[F.sum(c).alias(f"here_{c}") for c in sums])
    ranges = ranges.select("*", *[F.coalesce(F.sum(f"here_{c}").over(earlier), F.lit(0)).alias(f"before_{c}") for c in sums],
                           *[F.sum(f"here_{c}").over(Window.partitionBy(*group)).alias(f"all_{c}") for c in sums])
    if needed is not None:
        ranges = ranges.filter(needed)
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return ranged.join(ranges, "_range").select(
        *df.columns, *[(F.col(f"before_{c}") + F.sum(c).over(inside)).alias(f"upto_{c}") for c in sums],
        *[f"all_{c}" for c in sums])
