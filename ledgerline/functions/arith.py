"""Null-safe arithmetic helpers.

ANSI mode makes ``/`` raise on a zero divisor, so every ratio here goes through
``try_divide`` and states what a zero or missing base yields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num, den, default=None) -> Column:
    """num / den; ``default`` (NULL unless given) when den is 0 or NULL."""
    n, d = _col(num), _col(den)
    out = F.when(d.isNull() | (d == 0), F.lit(default)).otherwise(F.try_divide(n, d))
    return out.cast("double")


def pct(num, den, default=None, digits: int | None = None) -> Column:
    """100 * num / den with a chosen default for an empty base, optionally rounded."""
    value = safe_ratio(_col(num) * F.lit(100.0), den, default)
    return F.round(value, digits) if digits is not None else value


def ratio_if_positive(num, den) -> Column:
    """num / den when den > 0, else 0 (the sales report's rule for percentages)."""
    n, d = _col(num), _col(den)
    return F.when(d > 0, F.try_divide(n, d)).otherwise(F.lit(0.0)).cast("double")


def ceil_to(c, step: float) -> Column:
    """Round up to the next multiple of ``step``."""
    return (F.ceil(_col(c) / F.lit(step)) * F.lit(step)).cast("double")


def clamp(c, low=None, high=None) -> Column:
    out = _col(c)
    if low is not None:
        out = F.greatest(out, F.lit(low))
    if high is not None:
        out = F.least(out, F.lit(high))
    return out
