"""Key, array and nested-value helpers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compose_key(*cols, sep: str = "-") -> Column:
    """Join parts with ``sep`` (a series key such as region-category-product)."""
    return F.concat_ws(sep, *[_col(c).cast("string") for c in cols])


def split_key(c, sep: str = "-", parts: int = 3) -> Column:
    """Split a composed key back into at most ``parts`` pieces; the last piece keeps any further separators."""
    return F.split(_col(c), _escape(sep), parts)


def strip_prefix(c, pattern: str) -> Column:
    """Remove a leading match of ``pattern`` once (anchored)."""
    return F.regexp_replace(_col(c), "^(?:" + pattern + ")", "")


def _escape(sep: str) -> str:
    return re.sub(r"([.^$*+?()\[\]{}|\\])", r"\\\1", sep)


def path_features(c, sep: str = ",") -> dict[str, Column]:
    """From a separated hand-off list: array, length, distinct length, last element."""
    arr = F.filter(F.transform(F.split(F.coalesce(_col(c), F.lit("")), sep), lambda x: F.trim(x)), lambda x: x != "")
    return {"path": arr, "path_len": F.size(arr), "path_distinct": F.size(F.array_distinct(arr)),
            "path_last": F.try_element_at(arr, F.lit(-1))}


def class_probability(c, label) -> Column:
    """Probability of one class from an array of (label, prob) structs or an MLlib probability vector."""
    col = _col(c)
    if isinstance(label, int):
        from pyspark.ml.functions import vector_to_array
        return vector_to_array(col)[label]
    hit = F.filter(col, lambda s: s["label"] == F.lit(label))
    return F.try_element_at(F.transform(hit, lambda s: s["prob"]), F.lit(1))


def parse_json_rows(c, schema: str) -> Column:
    """A JSON array text -> array of typed structs (use with ``inline`` to get rows)."""
    return F.from_json(_col(c), f"array<struct<{schema}>>")
