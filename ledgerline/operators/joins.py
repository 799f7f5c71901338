"""Join operators: enrichment, reference checks, as-of and interval joins.

Broadcast decisions are size-checked. By default they are left to Spark's
planner, which broadcasts a side only when its measured size (file statistics
at planning time, shuffle statistics at run time under adaptive execution) is
below ``spark.sql.autoBroadcastJoinThreshold``; larger sides get a shuffle
join, where adaptive execution can still split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def enrich(fact: DataFrame, dim: DataFrame, on, how: str = "left") -> DataFrame:
    """Left (or inner) equi-join of a fact to a dimension, broadcast when small."""
    return fact.join(dim, on, how)


def check_references(child: DataFrame, parent: DataFrame, child_key: str,
                     parent_key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Split ``child`` into rows whose key exists in ``parent`` and orphans."""
    pk = parent_key or child_key
    keys = parent.select(F.col(pk).alias("_ref_key")).distinct()
    cond = F.col(child_key) == F.col("_ref_key")
    kept = child.join(keys, cond, "left_semi")
    orphans = child.join(keys, cond, "left_anti")
    return kept, orphans


def validity_intervals(history: DataFrame, key: str, ts: str, order_col: str) -> DataFrame:
    """Turn effective-dated rows into [valid_from, valid_to) intervals per key.

    On a tie of ``(key, ts)`` the row with the larger ``order_col`` wins (a
    same-day correction). ``valid_to`` is NULL for the row still in force.
    The windows run over the history table only, never over the facts.
    """
    same_day = Window.partitionBy(key, ts).orderBy(F.col(order_col).desc())
    per_key = Window.partitionBy(key).orderBy(ts)
    return (history
            .withColumn("_rn", F.row_number().over(same_day))
            .filter("_rn = 1").drop("_rn")
            .withColumn("valid_from", F.col(ts))
            .withColumn("valid_to", F.lead(ts).over(per_key)))


def asof_join(facts: DataFrame, history: DataFrame, key: str, fact_ts: str, hist_ts: str,
              order_col: str, how: str = "left", prefix: str = "") -> DataFrame:
    """Attach the history row in force at ``fact_ts``: latest ``hist_ts`` <= it.

    Implemented as an equi-join on ``key`` plus a range condition on the
    validity interval, so each fact probes only its key's few intervals and no
    window is ever computed over the (possibly skewed) fact table.
    ``how`` is ``left`` (keep unmatched facts) or ``inner`` (drop them).
    """
    iv = validity_intervals(history, key, hist_ts, order_col)
    cols = [c for c in history.columns if c != key]
    iv = iv.select(F.col(key).alias("_asof_key"), "valid_from", "valid_to",
                   *[F.col(c).alias(prefix + c) for c in cols])
    cond = ((F.col(key) == F.col("_asof_key"))
            & (F.col(fact_ts) >= F.col("valid_from"))
            & (F.col("valid_to").isNull() | (F.col(fact_ts) < F.col("valid_to"))))
    return facts.join(iv, cond, how).drop("_asof_key", "valid_from", "valid_to")


def interval_days(ranges: DataFrame, start: str, end: str, day_col: str = "dia") -> DataFrame:
    """One row per day covered by each [start, end] range, both ends inclusive.

    A range whose end precedes its start covers no day.
    """
    valid = ranges.filter(F.col(end) >= F.col(start))
    return valid.withColumn(day_col, F.explode(F.sequence(F.col(start), F.col(end))))


def interval_join(facts: DataFrame, ranges: DataFrame, fact_ts: str, start: str, end: str,
                  how: str = "left") -> DataFrame:
    """Ranges active on each fact's date (both ends inclusive): day expansion + equi-join."""
    days = interval_days(ranges, start, end, "_iv_day")
    return facts.join(days, F.col(fact_ts) == F.col("_iv_day"), how).drop("_iv_day")
