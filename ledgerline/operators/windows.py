"""Window operators over ordered series (per key).

These run over aggregated series (one row per key and period), never over
raw fact rows, so each window partition is one short series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.arith import safe_ratio
from ledgerline.session import stored


def fill_periods(df: DataFrame, key: str, period: str, value: str, step: str = "month",
                 fill=0.0) -> DataFrame:
    """Regular series: every period between each key's first and last, missing -> ``fill``."""
    bounds = df.groupBy(key).agg(F.min(period).alias("_lo"), F.max(period).alias("_hi"))
    grid = bounds.select(key, F.explode(F.sequence("_lo", "_hi", F.expr(f"interval 1 {step}"))).alias(period))
    out = grid.join(df, [key, period], "left")
    return out.withColumn(value, F.coalesce(F.col(value), F.lit(fill)))


def interpolate(df: DataFrame, key: str, order: str, value: str, out: str | None = None) -> DataFrame:
    """Linear interpolation by position; leading gaps stay NULL, trailing gaps take the last value."""
    out = out or value
    w = Window.partitionBy(key).orderBy(order)
    pos = df.withColumn("_pos", F.row_number().over(w))
    before = w.rowsBetween(Window.unboundedPreceding, 0)
    after = w.rowsBetween(0, Window.unboundedFollowing)
    known = F.when(F.col(value).isNotNull(), F.col("_pos"))
    pos = pos.select("*",
                     F.last(F.col(value), ignorenulls=True).over(before).alias("_pv"),
                     F.last(known, ignorenulls=True).over(before).alias("_pp"),
                     F.first(F.col(value), ignorenulls=True).over(after).alias("_nv"),
                     F.first(known, ignorenulls=True).over(after).alias("_np"))
    lin = F.col("_pv") + (F.col("_nv") - F.col("_pv")) * (F.col("_pos") - F.col("_pp")) / (F.col("_np") - F.col("_pp"))
    filled = (F.when(F.col(value).isNotNull(), F.col(value))
              .when(F.col("_pv").isNull(), F.lit(None))
              .when(F.col("_nv").isNull(), F.col("_pv"))
              .otherwise(lin))
    return pos.withColumn(out, filled.cast("double")).drop("_pos", "_pv", "_pp", "_nv", "_np")


def mad_clean(df: DataFrame, key: str, value: str, k: float = 3.0, out: str = "cleaned") -> DataFrame:
    """NULL values beyond median +- k * MAD (unscaled) per key."""
    med = df.groupBy(key).agg(F.median(value).alias("_med"))
    dev = df.join(med, key).withColumn("_dev", F.abs(F.col(value) - F.col("_med")))
    mad = dev.groupBy(key).agg(F.median("_dev").alias("_mad"))
    x = dev.join(mad, key)
    keep = F.col("_dev") <= F.lit(k) * F.col("_mad")
    return x.withColumn(out, F.when(keep, F.col(value))).drop("_med", "_dev", "_mad")


def period_change(df: DataFrame, key: str | None, order: str, value: str, digits: int | None = 1,
                  out: str = "diff_pct") -> DataFrame:
    """Percentage change from the previous row; NULL on the first row or a zero base."""
    w = (Window.partitionBy(key) if key else Window.partitionBy()).orderBy(order)
    prev = F.lag(value).over(w)
    change = safe_ratio(F.lit(100.0) * (F.col(value) - prev), prev)
    return df.withColumn(out, F.round(change, digits) if digits is not None else change)


def pareto(df: DataFrame, item: str, value: str, digits: int = 1) -> DataFrame:
    """Descending totals with rank and cumulative percentage (over an aggregated table)."""
    order = [F.col(value).desc(), F.col(item)]
    w = Window.orderBy(*order)
    cum = F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum(value).over(Window.partitionBy())
    return df.select("*", F.row_number().over(w).cast("int").alias("rank"),
                     F.round(F.lit(100.0) * cum / total, digits).alias("pct_acumulado"))


def lag_features(df: DataFrame, key: str, order: str, y: str, lags: int = 12, windows=(3, 6, 12)) -> DataFrame:
    """Lags 1..n as an array, calendar terms and trailing mean/sd; incomplete rows dropped."""
    w = Window.partitionBy(key).orderBy(order)
    out = df.withColumn("lags", F.array(*[F.lag(y, i).over(w) for i in range(1, lags + 1)]))
    d = F.col(order)
    out = out.withColumn("month", F.month(d)).withColumn("quarter", F.quarter(d)).withColumn("year", F.year(d)) \
        .withColumn("month_sin", F.sin(F.lit(2 * 3.141592653589793) * F.col("month") / 12)) \
        .withColumn("month_cos", F.cos(F.lit(2 * 3.141592653589793) * F.col("month") / 12))
    for n in windows:
        prev = w.rowsBetween(-n, -1)
        out = out.withColumn(f"ma_{n}", F.avg(y).over(prev)).withColumn(
            f"std_{n}", F.when(F.count(y).over(prev) == 1, F.lit(0.0)).otherwise(F.stddev_samp(y).over(prev)))
    cols = ["lags"] + [f"ma_{n}" for n in windows] + [f"std_{n}" for n in windows]
    complete = F.col(y).isNotNull() & ~F.exists("lags", lambda x: x.isNull())
    for c in cols[1:]:
        complete = complete & F.col(c).isNotNull()
    return out.filter(complete)


FEATURE_COLS = ["month", "quarter", "year", "month_sin", "month_cos", "ma_3", "std_3", "ma_6", "std_6", "ma_12",
                "std_12"]


def _step_features(grid: DataFrame, keys: list[str], period: str, lags: int) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(period)
    f = grid.withColumn("lags", F.array(*[F.lag("_y", i).over(w) for i in range(1, lags + 1)]))
    d = F.col(period)
    f = f.withColumn("month", F.month(d)).withColumn("quarter", F.quarter(d)).withColumn("year", F.year(d)) \
        .withColumn("month_sin", F.sin(F.lit(2 * 3.141592653589793) * F.col("month") / 12)) \
        .withColumn("month_cos", F.cos(F.lit(2 * 3.141592653589793) * F.col("month") / 12))
    for n in (3, 6, 12):
        prev = w.rowsBetween(-n, -1)
        f = f.withColumn(f"ma_{n}", F.avg("_y").over(prev)).withColumn(
            f"std_{n}", F.when(F.count("_y").over(prev) == 1, F.lit(0.0)).otherwise(F.stddev_samp("_y").over(prev)))
    return f


def _boosted_model(history: DataFrame, key: str, period: str, lags: int, max_iter: int, seed: int):
    """The fitted trees, their feature assembler, and the rows they learned from.

    The rows are stored in as few files as their size is worth: every level of every
    tree runs a task for each.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.regression import GBTRegressor

    asm = VectorAssembler(inputCols=["_lagv"] + FEATURE_COLS, outputCol="_f")
    feats = lag_features(history, key, period, "_y", lags)
    train = stored(asm.transform(feats.withColumn("_lagv", array_to_vector("lags"))).hint("rebalance"))
    return GBTRegressor(featuresCol="_f", labelCol="_y", maxIter=max_iter, maxDepth=4, seed=seed).fit(train), asm, train


def boosted_fitted(series: DataFrame, key: str, period: str, y: str, seed: int = 42, lags: int = 12,
                   max_iter: int = 30) -> DataFrame:
    """``key, period, fitted``: what the trees of :func:`boosted_forecast`, trained on all data, give for past periods.

    The first periods of a series lack lags and have no row.
    """
    base = series.select(key, period, F.col(y).cast("double").alias("_y"))
    model, _, train = _boosted_model(base, key, period, lags, max_iter, seed)
    return model.transform(train).select(key, period, F.col("prediction").alias("fitted"))


def boosted_forecast(series: DataFrame, key: str, period: str, y: str, h: int, held_out=(0,), seed: int = 42,
                     lags: int = 12, max_iter: int = 30) -> DataFrame:
    """Pooled gradient-boosted trees on lag/calendar/rolling features, forecast recursively.

    For each number in ``held_out`` one model is trained on every series less
    that many of its own last periods; the recursions of all of them run
    together, keyed by (index in ``held_out``, series). Each of the ``h`` steps
    appends one predicted period per series and recomputes its features from
    actual + predicted values, so rolling features do not freeze. Returns
    (origin, key, period, yhat, step).
    """
    from pyspark.ml.functions import array_to_vector
    from ledgerline.session import scratch_root

    scratch_root(series.sparkSession)
    latest_first = Window.partitionBy(key).orderBy(F.col(period).desc())
    base = series.select(key, period, F.col(y).cast("double").alias("_y"), F.row_number().over(latest_first).alias("_back"))
    models, parts = {}, []
    for i, n in enumerate(held_out):
        hist = base.filter(F.col("_back") > n).drop("_back")
        models[i], asm, _ = _boosted_model(hist, key, period, lags, max_iter, seed)
        parts.append(hist.withColumn("origin", F.lit(i)))
    known = parts[0]
    for p in parts[1:]:
        known = known.unionByName(p)
    known = known.checkpoint()
    keys = ["origin", key]
    out = None
    for step in range(1, h + 1):
        nxt = known.groupBy(*keys).agg(F.add_months(F.max(period), 1).alias(period))
        grid = known.unionByName(nxt.withColumn("_y", F.lit(None).cast("double")))
        # the rows to predict are exactly the appended ones (target still NULL)
        f = _step_features(grid, keys, period, lags).filter(F.col("_y").isNull()) \
            .filter(~F.exists("lags", lambda x: x.isNull()))
        vec = asm.transform(f.withColumn("_lagv", array_to_vector("lags")))
        preds = None
        for i, model in models.items():
            p = model.transform(vec.filter(F.col("origin") == i)).select(*keys, period,
                                                                          F.col("prediction").alias("_y"))
            preds = p if preds is None else preds.unionByName(p)
        preds = preds.checkpoint()
        # the series feeds both sides of the next step, so its lineage is cut every step
        known = known.unionByName(preds).checkpoint()
        step_rows = preds.select(*keys, period, F.col("_y").alias("yhat"), F.lit(step).alias("step"))
        out = step_rows if out is None else out.unionByName(step_rows)
    return out
