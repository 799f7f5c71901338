"""Running totals, quantiles and ROC points over ranges of rows, against plain computations on all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.operators import ml
from ledgerline.operators.ordering import running_totals


@pytest.fixture
def many_ranges(spark):
    """Keeps small tables in several ranges, as large ones are."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def _grouped(spark):
    rng = np.random.default_rng(5)
    rows = [("even", float(v)) for v in rng.normal(size=501)] + [("hot", 3.0)] * 400
    rows += [("hot", float(v)) for v in rng.integers(0, 9, 99)] + [(None, 1.0), (None, 4.0), ("one", 7.5), ("none", None)]
    return rows, spark.createDataFrame(rows, "g string, v double")


def test_running_totals_follow_the_order_in_each_group(spark, many_ranges):
    rows, df = _grouped(spark)
    counts = df.filter("v is not null").groupBy("g", "v").agg(F.count("*").alias("n"))
    found = running_totals(counts, [F.col("v").desc()], ["n"], ("g",)).collect()
    assert len(found) == len({r for r in rows if r[1] is not None})
    for r in found:
        own = [v for g, v in rows if g == r.g and v is not None]
        assert (r.upto_n, r.all_n) == (sum(v >= r.v for v in own), len(own))


def test_roc_points_of_a_score_per_row(spark, many_ranges):
    rng = np.random.default_rng(8)
    y = rng.integers(0, 2, 300)
    s = np.where(rng.random(300) < 0.2, 0.5, rng.random(300) + 0.3 * y)
    points = ml.roc_points(spark.createDataFrame([(int(a), float(b)) for a, b in zip(y, s)], "y int, s double"), "y", "s").collect()
    assert len(points) == len(set(s))
    pos, neg = s[y == 1], s[y == 0]
    auc = ((pos[:, None] > neg).sum() + 0.5 * (pos[:, None] == neg).sum()) / (len(pos) * len(neg))
    for p in points:
        assert (p.tp, p.fp, p.fn, p.tn) == tuple(int(n) for n in (
            (pos >= p.threshold).sum(), (neg >= p.threshold).sum(), (pos < p.threshold).sum(), (neg < p.threshold).sum()))
        assert np.isclose(p.auc, auc)


def test_roc_points_without_one_of_the_classes(spark):
    points = ml.roc_points(spark.createDataFrame([(1, 0.2), (1, 0.7)], "y int, s double"), "y", "s").collect()
    assert len(points) == 2 and all(p.auc is None and p.fpr is None for p in points)
    assert np.isnan(ml.binary_auc(spark.createDataFrame([], "y int, s double"), "y", "s"))
