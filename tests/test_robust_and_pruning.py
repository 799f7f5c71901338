"""Robust covariance and pruned trees on made-up rows."""

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from ledgerline.operators import pruning


def test_pruning_path_by_hand():
    leaves = [pruning.Node((str(i),), i, i) for i in range(3)]
    inner = pruning.Node(("r",), 1, 2, (leaves[1], leaves[2]))
    root = pruning.Node((), 0, 2, (leaves[0], inner))
    counts = np.array([[10.0, 0.0], [1.0, 4.0], [0.0, 5.0]])
    # Gini costs: the lower split takes 1.8 to 1.6, the upper one 9.9 to 1.8
    found = pruning.pruned_trees(root, counts)
    assert [len(t) for _, t in found] == [3, 2, 1]
    assert np.allclose([s for s, _ in found], [0, 0.2 / 20, 8.1 / 20])
    assert [len(t) for _, t in pruning.pruned_trees(root, counts, least=11)] == [2, 1]
    assert pruning.held_out_loss([root], counts, np.array([[0.0, 2.0], [0, 0], [0, 0]])) == pytest.approx(2 * (0.55 ** 2 * 2))


def test_pruned_tree_is_smaller_and_predicts_no_worse(spark):
    rng = np.random.default_rng(11)
    x = rng.uniform(size=(3000, 3))
    y = ((x[:, 0] > 0.5) ^ (rng.uniform(size=3000) < 0.2)).astype(float)  # one true split, a fifth of the labels wrong
    rows = [(i, float(t), Vectors.dense(v)) for i, (t, v) in enumerate(zip(y, x.tolist()))]
    df = spark.createDataFrame(rows, ["id", "label", "features"]).withColumn("fold", (F.col("id") % 5).cast("int"))
    train, test = df.filter("id < 1500"), df.filter("id >= 1500")
    tree = DecisionTreeClassifier(maxDepth=5, leafCol="leaf")
    leaves, counts = pruning.pruned_tree(train, tree, ["a", "b", "c"], "fold", 5)
    model = tree.fit(train)
    new = pruning.leaf_counts(model.transform(test), len(counts), 2)
    right = sum(new[n.first:n.last + 1].sum(axis=0)[counts[n.first:n.last + 1].sum(axis=0).argmax()] for n in leaves)
    assert len(leaves) < len(counts) / 2 and counts.sum() == 1500
    assert right >= model.transform(test).filter("prediction = label").count()
    assert leaves[0].conditions[0].startswith("a <= 0.")
