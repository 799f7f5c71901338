"""Steps that pass over their rows many times get them computed once, in few files however many partitions shuffles have."""

import datetime as dt

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators import ml, windows
from ledgerline.plans import people, sales


class Seen(Exception):
    pass


@pytest.fixture
def many_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def rows_given_to(monkeypatch, owner, name, run):
    """The first DataFrame that ``run`` gives to the function ``name`` of ``owner``."""
    def stop(*given, **_):
        raise Seen(next(g for g in given if isinstance(g, DataFrame)))

    monkeypatch.setattr(owner, name, stop)
    with pytest.raises(Seen) as seen:
        run()
    return seen.value.args[0]


def test_pooled_trees_learn_from_few_files(spark, many_partitions):
    months = [dt.date(2020 + m // 12, m % 12 + 1, 1) for m in range(30)]
    rows = [(f"d{k}", m, float(10 * k + m.month)) for k in range(20) for m in months]
    history = spark.createDataFrame(rows, "key string, period date, _y double")
    _, _, train = windows._boosted_model(history, "key", "period", 12, 2, 42)
    assert train.rdd.getNumPartitions() <= 2 and train.count() == 20 * 18


def test_overtime_forecasters_share_one_stored_series(spark, small_dir, many_partitions, monkeypatch):
    series = rows_given_to(monkeypatch, people, "_pandas_candidates", lambda: people.overtime_candidates(spark, small_dir))
    assert series.rdd.getNumPartitions() <= 2 and series.filter(F.col("y").isNull()).isEmpty()


def test_segments_price_all_sales_once(spark, small_dir, monkeypatch):
    features = rows_given_to(monkeypatch, ml, "standardize", lambda: sales.customer_segments(spark, small_dir))
    assert not any("drink_sales" in f for f in features.inputFiles())


def test_attrition_rows_are_balanced_once(spark, small_dir, monkeypatch):
    rows = rows_given_to(monkeypatch, Pipeline, "fit", lambda: people.train_attrition(spark, small_dir))
    assert "Join" not in rows._jdf.queryExecution().optimizedPlan().toString() and not rows.isEmpty()
