"""Calendar column helpers (all JVM-side expressions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c) -> Column:
    return F.trunc(_col(c), "month")


def week_start(c, first_day: str = "sunday") -> Column:
    """Latest ``first_day`` (sunday or monday) on or before the date."""
    d = _col(c)
    if first_day.lower().startswith("mon"):
        return F.date_trunc("week", d).cast("date")
    # dayofweek: 1 = Sunday .. 7 = Saturday
    return F.date_sub(d, F.dayofweek(d) - 1)


def iso_weekday(c) -> Column:
    """1 = Monday .. 7 = Sunday."""
    return F.weekday(_col(c)) + 1


def month_diff(later, earlier) -> Column:
    """Calendar month boundaries crossed: 12 * dyear + dmonth."""
    a, b = _col(later), _col(earlier)
    return (12 * (F.year(a) - F.year(b)) + F.month(a) - F.month(b)).cast("int")


def calendar_columns(df, date_col: str, holidays=None):
    """Add month/week starts, year-month, quarter, weekday, day name, workday flag.

    ``holidays`` is an optional DataFrame with a ``holiday`` date column; it is a
    small calendar list, joined by broadcast.
    """
    d = F.col(date_col)
    out = df.select(
        "*",
        month_start(d).alias("month_start"),
        week_start(d, "sunday").alias("week_start_sunday"),
        week_start(d, "monday").alias("week_start_monday"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.quarter(d).alias("quarter"),
        iso_weekday(d).alias("weekday"),
        F.date_format(d, "EEEE").alias("day_name"),
    )
    workday = F.col("weekday") <= 5
    if holidays is not None:
        hol = F.broadcast(holidays.select(F.col("holiday").alias("_hol")).distinct())
        out = out.join(hol, out[date_col] == hol["_hol"], "left")
        workday = workday & F.col("_hol").isNull()
        return out.withColumn("is_workday", workday).drop("_hol")
    return out.withColumn("is_workday", workday)
