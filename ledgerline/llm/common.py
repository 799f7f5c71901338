"""Helpers shared by the corpus operators: table reading, written intermediates, connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import scratch_path

#: Most 64-bit words in the bitmap that :func:`sieve` broadcasts.
SIEVE_SLOTS = 1 << 20


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The raw table ``name`` under ``root``, with the schema its files declare."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def written(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back.

    Cuts lineage, survives lost executors, and gives later joins a table of
    known size.
    """
    path = scratch_path(df.sparkSession, "llm", unique=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sieve(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``maybe`` added: false where ``key`` is surely not among the ``ids`` (same column), null ones included.

    Spares rows a shuffle. The ids become a bitmap of eight bits each, or more
    ids per bit from ``SIEVE_SLOTS`` words on, so that what is broadcast is
    bounded; then more rows are a maybe, and none is lost.
    """
    slots = 1 << max(10, min(SIEVE_SLOTS.bit_length() - 1, (ids.count() // 8).bit_length()))
    where = F.xxhash64(key)
    slot, bit = F.pmod(where, F.lit(slots)).cast("int"), F.pmod(F.shiftright(where, 40), F.lit(64)).cast("int")
    bitmap = written(ids.groupBy(slot.alias("slot"))
                     .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits")))
    return (rows.withColumn("slot", slot).join(F.broadcast(bitmap), "slot", "left")  # at most SIEVE_SLOTS rows
            .withColumn("maybe", F.coalesce(F.getbit("bits", bit) == 1, F.lit(False))).drop("slot", "bits"))


def keep_marked(rows: DataFrame, marks: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` is ``kept`` in ``marks``, one of each key, without the key.

    ``marks`` has ``key`` and ``kept`` once per row; keys are never null. Only
    rows whose key may be dropped or repeated are shuffled.
    """
    odd = written(marks.groupBy(key).agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
                  .filter("not kept or n > 1").select(key, "kept"))
    sieved = sieve(rows, odd, key)
    joined = sieved.filter("maybe").join(odd, key, "left")
    once = joined.filter("kept").dropDuplicates([key]).unionByName(joined.filter("kept is null")).drop("kept")
    return sieved.filter("not maybe").unionByName(once).drop(key, "maybe")


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node either has one link up and none down, or only links down."""
    ends = (edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
            .unionByName(edges.select(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter(
        "up > 1 or up = 1 and down = 1").agg(F.count("*")).first()[0] == 0


def _lowest(edges: DataFrame) -> DataFrame:
    """Smallest ``v`` per ``u``, written so that the join after it can split a node with very many links."""
    return written(edges.groupBy("u").agg(F.min("v").alias("m")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has a link.

    ``edges`` has columns ``a`` and ``b``; the result ``node``, ``component``
    with one row per linked node. Alternates the large-star and small-star
    steps, which keep components whole and end, after a number of steps that
    grows with the logarithm of the graph, in one star per component.
    """
    stars = written(edges.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                    .distinct())
    while not _only_stars(stars):
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(_lowest(both), "u").filter("v > u")
                 .select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct())
        large = written(large)
        lowest = _lowest(large)
        small = (large.join(lowest, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(lowest.select("u", F.col("m").alias("v"))).distinct())
        stars = written(small)
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
