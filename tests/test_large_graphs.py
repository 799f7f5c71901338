"""Sampled betweenness and communities on made-up graphs."""

import random
from collections import defaultdict, deque

from pyspark.sql import functions as F

from ledgerline.operators import graph


def betweenness_by_search(neighbours, n):
    """Exact directed betweenness for edges of length one: a breadth-first search from each node."""
    score = defaultdict(float)
    for s in range(n):
        depth, paths, before, order, queue = {s: 0}, defaultdict(int, {s: 1}), defaultdict(list), [], deque([s])
        while queue:
            u = queue.popleft()
            order.append(u)
            for v in neighbours[u]:
                if v not in depth:
                    depth[v] = depth[u] + 1
                    queue.append(v)
                if depth[v] == depth[u] + 1:
                    paths[v] += paths[u]
                    before[v].append(u)
        through = defaultdict(float)
        for v in reversed(order):
            for u in before[v]:
                through[u] += paths[u] / paths[v] * (1 + through[v])
            if v != s:
                score[v] += through[v]
    return {v: score[v] / ((n - 1) * (n - 2)) for v in range(n)}


def test_sampled_sources_stay_within_their_error(spark):
    rnd, n = random.Random(8), 1000
    neighbours = {u: {rnd.randrange(n) if rnd.random() < 0.7 else rnd.randrange(20) for _ in range(5)} - {u} for u in range(n)}
    edges = spark.createDataFrame([(u, v, 1) for u in neighbours for v in neighbours[u]], "src long, dst long, weight long")
    exact = betweenness_by_search(neighbours, n)
    got = graph.betweenness(edges, F.lit(1.0), sources=150).collect()
    assert len(got) == n
    assert all(abs(r.betweenness - exact[r.node]) <= r.error_bound for r in got)
    assert abs(sum(r.betweenness for r in got) / sum(exact.values()) - 1) < 0.05
    hubs = [r for r in got if r.node < 20]  # three edges in ten lead to these
    assert all(abs(r.betweenness - exact[r.node]) <= 4 * r.std_error for r in hubs)
    assert sum(abs(r.betweenness - exact[r.node]) <= 2 * r.std_error for r in hubs) >= 17


def test_chained_cliques_each_form_a_community(spark):
    edges = [(f"{c}{i}", f"{c}{j}", 3) for c in "abcd" for i in range(5) for j in range(i)]
    edges += [("a0", "b0", 1), ("b1", "c1", 1), ("c2", "d2", 1), ("a3", "a3", 2)]
    e = spark.createDataFrame(edges, "src string, dst string, weight long")
    found = defaultdict(set)
    for r in graph.louvain(e).collect():
        found[r.community].add(r.node)
    assert sorted(map(sorted, found.values())) == [[f"{c}{i}" for i in range(5)] for c in "abcd"]
