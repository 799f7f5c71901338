"""Weakest-link pruning of decision trees, its strength chosen by cross-validation.

Spark's trees only stop early. Here a tree is grown in full and cut back
(Breiman et al. 1984): again and again the split goes that lowers the Gini cost
least per leaf, which gives a short row of ever smaller trees. Each fold's tree,
cut back alike, tells how well each strength predicts rows it hasn't seen. All
that leaves the executors is the number of rows per leaf and class.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Node:
    """A tree node over the leaves ``first`` to ``last``, which are numbered from left to right."""
    conditions: tuple[str, ...]
    first: int
    last: int
    children: tuple[Node, ...] = ()


def read_tree(model, names: list[str], categories: dict[str, list[str]] | None = None) -> Node:
    """Root of a fitted tree; conditions use ``names`` and, for indexed features, their ``categories``."""
    categories = categories or {}

    def sides(split) -> tuple[str, str]:
        name = names[split.featureIndex()]
        if split.getClass().getSimpleName() == "ContinuousSplit":
            return f"{name} <= {split.threshold()!r}", f"{name} > {split.threshold()!r}"
        labels = categories.get(name, [])

        def listed(codes) -> str:
            shown = [labels[int(c)] if int(c) < len(labels) else "other" for c in codes]
            return f"{name} = {shown[0]}" if len(shown) == 1 else f"{name} IN ({', '.join(shown)})"

        return listed(split.leftCategories()), listed(split.rightCategories())

    def walk(node, conditions: tuple[str, ...], first: int) -> Node:
        if node.subtreeDepth() == 0:
            return Node(conditions, first, first)
        low, high = sides(node.split())
        left = walk(node.leftChild(), (*conditions, low), first)
        right = walk(node.rightChild(), (*conditions, high), left.last + 1)
        return Node(conditions, first, right.last, (left, right))

    return walk(model._java_obj.rootNode(), (), 0)


def leaf_counts(rows: DataFrame, leaves: int, classes: int, leaf: str = "leaf", label: str = "label", held: str | None = None) -> np.ndarray:
    """Rows per leaf and class, [leaf, class]; with the 0/1 column ``held``, [held, leaf, class]."""
    found = np.zeros((2, leaves, classes))
    side = F.col(held).cast("int") if held else F.lit(0)
    for r in rows.groupBy(side.alias("s"), F.col(leaf).cast("int").alias("l"), F.col(label).cast("int").alias("c")).count().collect():
        found[r.s, r.l, r.c] = r["count"]
    return found if held else found[0]


def gini_cost(counts: np.ndarray) -> float:
    """Rows times Gini impurity."""
    n = counts.sum()
    return float(n - (counts ** 2).sum() / n) if n else 0.0


def _open(node: Node, closed: set[Node]) -> tuple[list[Node], list[Node]]:
    """(splits, leaves) of the tree in which ``closed`` nodes are leaves."""
    if not node.children or node in closed:
        return [], [node]
    parts = [_open(child, closed) for child in node.children]
    return [node, *parts[0][0], *parts[1][0]], parts[0][1] + parts[1][1]


def pruned_trees(root: Node, counts: np.ndarray, least: float = 0) -> list[tuple[float, list[Node]]]:
    """(strength, leaves) of each best smaller tree, from the whole one to the root alone.

    A strength is the cost per row that a leaf must save. Nodes with fewer than
    ``least`` rows are never split.
    """
    total = max(counts.sum(), 1.0)
    below = lambda node: counts[node.first:node.last + 1].sum(axis=0)
    closed = {node for node in _open(root, set())[0] if below(node).sum() < least}
    found = [(0.0, _open(root, closed)[1])]
    while splits := _open(root, closed)[0]:
        saves = {}
        for node in splits:
            leaves = _open(node, closed)[1]
            saves[node] = (gini_cost(below(node)) - sum(gini_cost(below(leaf)) for leaf in leaves)) / total / (len(leaves) - 1)
        weakest = min(saves.values())
        closed |= {node for node, saved in saves.items() if saved <= weakest + 1e-12}
        if weakest <= found[-1][0] + 1e-12:  # the same strength allows the smaller tree
            weakest = found.pop()[0]
        found.append((weakest, _open(root, closed)[1]))
    return found


def at_strength(trees: list[tuple[float, list[Node]]], strength: float) -> list[Node]:
    """Leaves of the smallest tree that ``strength`` allows."""
    return [leaves for s, leaves in trees if s <= strength][-1]


def held_out_loss(leaves: list[Node], seen: np.ndarray, held: np.ndarray) -> float:
    """Squared error of the class shares of ``seen`` rows on ``held`` rows, summed (Brier score)."""
    loss = 0.0
    for leaf in leaves:
        part, new = seen[leaf.first:leaf.last + 1].sum(axis=0), held[leaf.first:leaf.last + 1].sum(axis=0)
        share = part / part.sum() if part.sum() else np.full(len(part), 1 / len(part))
        loss += float((new * (1 - 2 * share + (share ** 2).sum())).sum())
    return loss


def pruned_tree(rows: DataFrame, tree, names: list[str], fold: str, folds: int, categories: dict[str, list[str]] | None = None,
                classes: int = 2, least_share: float = 0.01) -> tuple[list[Node], np.ndarray]:
    """(leaves, rows per grown leaf and class) of ``tree`` fitted on ``rows`` and cut back.

    ``tree`` is a decision tree classifier with a ``leafCol``; column ``fold``
    deals the rows to ``folds`` parts. Of the strengths at which the tree shrinks,
    the one with the least held-out error wins; on a tie, the smaller tree.
    """
    leaf, label = tree.getLeafCol(), tree.getLabelCol()

    def grow(part: DataFrame):
        model = tree.fit(part)
        return model, read_tree(model, names, categories)

    model, root = grow(rows)
    counts = leaf_counts(model.transform(rows), root.last + 1, classes, leaf, label)
    trees = pruned_trees(root, counts, least_share * counts.sum())
    limits = [s for s, _ in trees]
    typical = [math.sqrt(low * high) for low, high in zip(limits, limits[1:])] + [limits[-1]]
    losses = np.zeros(len(typical))
    for f in range(folds):
        part = rows.filter(F.col(fold) != f)
        if part.isEmpty():
            continue
        fitted, top = grow(part)
        seen, held = leaf_counts(fitted.transform(rows.withColumn("_held", F.col(fold) == f)), top.last + 1, classes, leaf, label, "_held")
        smaller = pruned_trees(top, seen, least_share * seen.sum())
        losses += [held_out_loss(at_strength(smaller, s), seen, held) for s in typical]
    best = max(i for i, loss in enumerate(losses) if loss <= losses.min() + 1e-9)
    return trees[best][1], counts
