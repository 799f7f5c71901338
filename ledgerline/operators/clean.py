"""Cleaning and validation operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def distinct_by_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per key when repeated rows are identical copies."""
    return df.dropDuplicates([key] if isinstance(key, str) else key)


def earliest_copy(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per key: the copy with the smallest ``order_col`` (then smallest row).

    An aggregate (``min_by``) rather than a window, so partial aggregation keeps
    a hot key from landing whole in one task.
    """
    others = [c for c in df.columns if c != key]
    picked = (df.groupBy(key)
                .agg(F.min_by(F.struct(*[F.col(c) for c in others]),
                              F.struct(F.col(order_col), *[F.col(c) for c in others if c != order_col]))
                      .alias("_row")))
    return picked.select(key, *[F.col("_row." + c).alias(c) for c in others]).select(*df.columns)


def latest_by_order(df: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """One row per key: the last row in ``order_cols`` order (aggregate, skew-safe)."""
    others = [c for c in df.columns if c != key]
    picked = (df.groupBy(key)
                .agg(F.max_by(F.struct(*[F.col(c) for c in others]),
                              F.struct(*[F.col(c) for c in order_cols])).alias("_row")))
    return picked.select(key, *[F.col("_row." + c).alias(c) for c in others])


def trim_all(c) -> F.Column:
    """Strip leading/trailing whitespace (spaces, tabs, line breaks)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def drop_incomplete(df: DataFrame, cols: list[str], placeholders=("...",)) -> DataFrame:
    """Remove rows where any column is NULL, blank or a placeholder token."""
    conds = []
    for c in cols:
        t = trim_all(F.col(c).cast("string"))
        conds.append(F.col(c).isNotNull() & (t != "") & ~t.isin(*placeholders))
    return df.filter(reduce(lambda a, b: a & b, conds)) if conds else df


NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
           T.DecimalType)


def quality_report(df: DataFrame) -> DataFrame:
    """Per column: type, rows, missing, blank, zero and distinct counts, in one pass.

    All counters of all columns are computed in a single aggregate; the wide
    result row is then turned into one row per column.
    """
    exprs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        exprs.append(F.count_if(c.isNull()).alias(f"m{i}"))
        if isinstance(f.dataType, T.StringType):
            exprs.append(F.count_if(c.isNotNull() & (trim_all(c) == "")).alias(f"b{i}"))
        else:
            exprs.append(F.lit(0).cast("long").alias(f"b{i}"))
        if isinstance(f.dataType, NUMERIC):
            exprs.append(F.count_if(c == 0).alias(f"z{i}"))
        else:
            exprs.append(F.lit(0).cast("long").alias(f"z{i}"))
        exprs.append(F.count_distinct(c).alias(f"d{i}"))
    wide = df.agg(*exprs)
    structs = [F.struct(F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"m{i}").alias("missing"), F.col(f"b{i}").alias("blank"),
                        F.col(f"z{i}").alias("zero"), F.col(f"d{i}").alias("distinct_values"))
               for i, f in enumerate(df.schema.fields)]
    long = wide.select(F.col("_rows").alias("rows"), F.inline(F.array(*structs)))
    rows = F.col("rows")
    return long.select(
        "column_name", "data_type", "rows",
        "missing", F.try_divide(F.col("missing") * 100.0, rows).alias("missing_pct"),
        "blank", F.try_divide(F.col("blank") * 100.0, rows).alias("blank_pct"),
        "zero", F.try_divide(F.col("zero") * 100.0, rows).alias("zero_pct"),
        "distinct_values")


def impute(df: DataFrame, strategies: dict[str, object]) -> DataFrame:
    """Fill NULL/NaN per column with a constant, 'mean' or 'median' (exact).

    The statistics come from one aggregate over the frame; the driver only
    receives one number per column.
    """
    stats = {}
    aggs = []
    for c, s in strategies.items():
        if s == "mean":
            aggs.append(F.avg(F.nanvl(F.col(c).cast("double"), F.lit(None))).alias(c))
        elif s == "median":
            aggs.append(F.percentile(F.col(c).cast("double"), 0.5).alias(c))
    if aggs:
        row = df.agg(*aggs).first()
        stats = row.asDict()
    out = df
    for c, s in strategies.items():
        fill = stats.get(c, s) if s in ("mean", "median") else s
        col = F.col(c)
        if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
            col = F.nanvl(col, F.lit(None).cast("double"))
        out = out.withColumn(c, F.coalesce(col, F.lit(fill).cast(df.schema[c].dataType)
                                           if fill is not None else F.lit(None)))
    return out


def rule_violations(df: DataFrame, rules: list[tuple[str, str, F.Column]]) -> DataFrame:
    """Count rows breaking each rule in one aggregate.

    ``rules`` is a list of (rule name, column name, boolean Column that is true
    on a violating row). Returns (rule, column_name, violations, rows).
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.coalesce(cond, F.lit(False))).alias(f"v{i}") for i, (_, _, cond) in enumerate(rules)]
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(r).alias("rule"), F.lit(c).alias("column_name"),
                        F.col(f"v{i}").alias("violations"))
               for i, (r, c, _) in enumerate(rules)]
    return wide.select(F.inline(F.array(*structs)), F.col("_rows").alias("rows"))


def conform(df: DataFrame, schema: str | T.StructType, by: str = "name", required: list[str] | None = None,
            on_missing: str = "fail") -> DataFrame:
    """Select, rename, case-fold and cast to ``schema``; match columns by name (case-blind) or position.

    Missing required columns fail (``on_missing='fail'``) or come back NULL (``'null'``).
    """
    st = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    if by == "position":
        src = df.toDF(*[f.name for f in st.fields][:len(df.columns)] + df.columns[len(st.fields):])
        lookup = {c: c for c in src.columns}
    else:
        src = df
        lookup = {c.strip().lower(): c for c in df.columns}
    missing = [f.name for f in st.fields if (f.name.lower() if by != "position" else f.name) not in lookup]
    need = set(required or [f.name for f in st.fields])
    if on_missing == "fail" and need & set(missing):
        raise ValueError(f"missing required columns: {sorted(need & set(missing))}")
    cols = []
    for f in st.fields:
        k = f.name.lower() if by != "position" else f.name
        if k in lookup:
            cols.append(F.col(f"`{lookup[k]}`").try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return src.select(*cols)


def recode(df: DataFrame, col: str, mapping: dict, default=None, out: str | None = None) -> DataFrame:
    """Lookup with a default (e.g. 1/0/NULL -> approved/rejected/pending)."""
    expr = None
    for k, v in mapping.items():
        cond = F.col(col).isNull() if k is None else F.col(col) == F.lit(k)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.withColumn(out or col, expr)


def trailing_period(df: DataFrame, date_col: str, months: int | None = None, days: int | None = None) -> DataFrame:
    """Rows from the table's latest date back ``months`` (to that month's first day) or ``days``."""
    latest = df.agg(F.max(date_col)).scalar()
    if months is not None:
        start = F.add_months(F.trunc(latest, "month"), -months)
    else:
        start = F.date_sub(latest, days or 0)
    return df.filter(F.col(date_col) >= start)


def complete_months(df: DataFrame, date_col: str, as_of) -> DataFrame:
    """Drop the latest month only when it is the month of ``as_of``."""
    last = df.agg(F.trunc(F.max(date_col), "month")).scalar()
    return df.filter((F.trunc(F.col(date_col), "month") != last) | (last != F.trunc(F.lit(as_of).cast("date"), "month")))


def rule_flags(df: DataFrame, rules: dict[str, F.Column]) -> DataFrame:
    """Boolean columns from named rule expressions (NULL-safe: a NULL rule is false)."""
    out = df
    for name, cond in rules.items():
        out = out.withColumn(name, F.coalesce(cond, F.lit(False)))
    return out


def impute_by_rule(df: DataFrame, rules: list[tuple[str, F.Column]]) -> DataFrame:
    """Ordered fills: each (column, fill expression) runs after the previous ones."""
    out = df
    for col, fill in rules:
        out = out.withColumn(col, F.coalesce(F.col(col), fill))
    return out


def sample_rows(df: DataFrame, key: str, fraction: float, seed: int = 42) -> DataFrame:
    """Rows whose key falls in a seeded hash fraction: whole groups in or out, any partitioning."""
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
    return df.filter(u < F.lit(fraction))


def parse_datetimes(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Typed dates/timestamps: {column: format}; 'epoch_ms' / 'epoch_us' formats read numbers; bad -> NULL."""
    out = df
    for c, fmt in cols.items():
        if fmt == "epoch_ms":
            out = out.withColumn(c, F.timestamp_millis(F.col(c).cast("long")))
        elif fmt == "epoch_us":
            out = out.withColumn(c, F.timestamp_micros(F.col(c).cast("long")))
        elif any(x in fmt for x in ("H", "m:", "s")):
            out = out.withColumn(c, F.try_to_timestamp(F.col(c).cast("string"), F.lit(fmt)))
        else:
            out = out.withColumn(c, F.try_to_date(F.col(c).cast("string"), fmt))
    return out
