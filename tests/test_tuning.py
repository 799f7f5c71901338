"""Folds, oversampling inside folds, feature elimination and tuning on F1, on made-up rows."""

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from ledgerline.operators import ml
from ledgerline.plans.people import smote


def test_synthetic_rows_stay_between_rows_of_one_fold(spark):
    rng = np.random.default_rng(4)
    rows = [(i, float(rng.normal()), int(i < 23)) for i in range(140)]
    df = ml.stratified_folds(spark.createDataFrame(rows, "id long, x double, y int"), "id", "y", 5)
    sizes = {(r.y, r.fold): r["count"] for r in df.groupBy("y", "fold").count().collect()}
    assert sorted(n for (y, _), n in sizes.items() if y == 1) == [4, 4, 5, 5, 5]
    # folds lie far apart, so a mix of two folds would show
    out = smote(df.withColumn("x", F.col("x") + 1000 * F.col("fold")), ["x"], "y", k=3, block=4, within="fold", mark="made")
    assert {r.y: r["count"] for r in out.groupBy("y").count().collect()} == {0: 117, 1: 117}
    made = out.filter("made").collect()
    assert len(made) == 94 and all(abs(r.x - 1000 * r.fold) < 10 for r in made)


def test_elimination_finds_the_features_that_decide(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(400, 9))
    rows = [(float(r[2] > 0 and r[7] > -0.3), Vectors.dense(r.tolist())) for r in x]
    df = spark.createDataFrame(rows, ["label", "all"])
    tree = DecisionTreeClassifier(labelCol="label", featuresCol="features", maxDepth=3)
    assert ml.select_features(df, "all", tree, keep=2) == [2, 7]
    assert ml.select_features(df, "all", tree, keep=9) == list(range(9))


def test_tuning_takes_the_depth_that_the_rule_needs(spark):
    rng = np.random.default_rng(7)
    rows = [(float((a > 0) != (b > 0)), Vectors.dense([a, b]), i % 4, float(i % 3 > 0))
            for i, (a, b) in enumerate(rng.normal(size=(600, 2)).tolist())]
    df = spark.createDataFrame(rows, ["label", "features", "fold", "real"]).withColumn("fold", F.col("fold").cast("int"))
    best = ml.tune_on_f1(df, DecisionTreeClassifier(labelCol="label", featuresCol="features"), {"maxDepth": [1, 5]}, 4, "fold", "real")
    assert best.getMaxDepth() == 5
