"""Generic aggregation operators: summaries, frequencies, cross-tabs, facets, stacking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def summarize(df: DataFrame, by: list[str], measures: dict[str, F.Column], having: F.Column | None = None) -> DataFrame:
    """Grouped measures (partial + final aggregate) with an optional HAVING condition."""
    out = df.groupBy(*by).agg(*[m.alias(k) for k, m in measures.items()])
    return out.filter(having) if having is not None else out


def frequency(df: DataFrame, col: str, within: list[str] | None = None, distinct_of: str | None = None) -> DataFrame:
    """Count and share of each value, optionally within groups and counting distinct people.

    With ``distinct_of`` one person can count under several values, so shares can add to more than 1.
    """
    within = within or []
    cnt = F.count_distinct(distinct_of) if distinct_of else F.count(F.lit(1))
    per = df.groupBy(*within, col).agg(cnt.alias("count"))
    if distinct_of and within:
        per = per.join(df.groupBy(*within).agg(F.count_distinct(distinct_of).alias("_base")), within)
        denom = F.col("_base")
    elif distinct_of:
        denom = df.agg(F.count_distinct(distinct_of)).scalar()
    else:
        denom = F.sum("count").over(Window.partitionBy(*within))
    return per.withColumn("share", F.col("count") / denom).drop("_base")


def crosstab(df: DataFrame, rows: str, cols: str, value: str | None = None, margins: bool = False) -> DataFrame:
    """Two-way counts (or sums of ``value``) in long form; with margins, 'ALL' totals via ``cube``."""
    agg = F.sum(value) if value else F.count(F.lit(1))
    if not margins:
        return df.groupBy(rows, cols).agg(agg.alias("value"))
    cubed = df.cube(rows, cols).agg(F.grouping(rows).alias("_gr"), F.grouping(cols).alias("_gc"), agg.alias("value"))
    return cubed.select(F.when(F.col("_gr") == 1, "ALL").otherwise(F.col(rows).cast("string")).alias(rows),
                        F.when(F.col("_gc") == 1, "ALL").otherwise(F.col(cols).cast("string")).alias(cols), "value")


def facets(df: DataFrame, cols: list[str], date_col: str | None = None) -> DataFrame:
    """Sorted distinct non-NULL values per column (as text) plus date bounds."""
    structs = [F.struct(F.lit(c).alias("facet"), F.col(c).cast("string").alias("value")) for c in cols]
    vals = df.select(F.inline(F.array(*structs))).filter(F.col("value").isNotNull()).distinct()
    if date_col:
        b = df.agg(F.min(date_col).cast("string").alias("lo"), F.max(date_col).cast("string").alias("hi"))
        vals = vals.unionByName(b.select(F.inline(F.array(
            F.struct(F.lit("date_min").alias("facet"), F.col("lo").alias("value")),
            F.struct(F.lit("date_max").alias("facet"), F.col("hi").alias("value"))))))
    return vals


def stack_series(history: DataFrame, forecasts: dict[str, DataFrame], origin_col: str = "origen",
                 history_label: str = "Historico") -> DataFrame:
    """UNION ALL of history and tagged forecasts; columns missing on one side become NULL."""
    out = history.withColumn(origin_col, F.lit(history_label))
    for label, fc in forecasts.items():
        out = out.unionByName(fc.withColumn(origin_col, F.lit(label)), allowMissingColumns=True)
    return out


def align_series(frames: dict[str, DataFrame], period: str) -> DataFrame:
    """Full outer join of several (period, value...) frames by period, each prefixed by its name."""
    out = None
    for name, df in frames.items():
        renamed = df.select(period, *[F.col(c).alias(f"{name}_{c}") for c in df.columns if c != period])
        out = renamed if out is None else out.join(renamed, period, "full")
    return out


def scenario_change(df: DataFrame, key: str, period: str, value: str, origin_col: str, history_label: str,
                    out: str = "pct_change") -> DataFrame:
    """% change from the previous row of the same key and origin; a scenario's first point is
    compared with the last actual of its key."""
    w = Window.partitionBy(key, origin_col).orderBy(period)
    last_actual = df.filter(F.col(origin_col) == history_label).groupBy(key).agg(
        F.max_by(value, period).alias("_last"))
    prev = F.coalesce(F.lag(value).over(w), F.when(F.col(origin_col) != history_label, F.col("_last")))
    res = df.join(last_actual, key, "left")
    return res.withColumn(out, F.when(prev != 0, F.lit(100.0) * (F.col(value) - prev) / prev)).drop("_last")
