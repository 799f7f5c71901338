"""Hand-worked cases and brute-force checks for the generic operators."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.functions.calendar import month_diff, week_start
from ledgerline.operators import graph, ml, windows
from ledgerline.operators.joins import asof_join, interval_days
from ledgerline.operators.ordering import global_rank
from ledgerline.plans.contact import anderson_darling, capability, equal_width_histogram

D = dt.date


def test_week_starts_and_month_diff(spark):
    df = spark.createDataFrame([(D(2024, 1, 7), D(2024, 1, 31), D(2024, 2, 1))], "d date, a date, b date")
    r = df.select(week_start("d", "sunday").alias("s"), week_start("d", "monday").alias("m"),
                  month_diff("b", "a").alias("md")).first()
    assert r.s == D(2024, 1, 7) and r.m == D(2024, 1, 1) and r.md == 1


def test_asof_join_picks_latest_on_or_before(spark):
    prices = spark.createDataFrame([(1, 10, D(2024, 1, 1), 5.0), (2, 10, D(2024, 2, 1), 6.0),
                                    (3, 10, D(2024, 2, 1), 7.0)],
                                   "pid long, producto_id long, fecha_actualizacion date, precio double")
    sales = spark.createDataFrame([(1, 10, D(2023, 12, 31)), (2, 10, D(2024, 1, 31)), (3, 10, D(2024, 2, 1))],
                                  "venta_id long, producto_id long, fecha date")
    out = {r.venta_id: r.precio for r in asof_join(sales, prices, "producto_id", "fecha", "fecha_actualizacion",
                                                    "pid").collect()}
    # before any price: no match; January price; same-day correction (higher id) wins
    assert out == {1: None, 2: 5.0, 3: 7.0}


def test_interval_days_inclusive_and_inverted(spark):
    r = spark.createDataFrame([(1, D(2024, 1, 1), D(2024, 1, 3)), (2, D(2024, 1, 5), D(2024, 1, 4))],
                              "id int, a date, b date")
    days = interval_days(r, "a", "b").collect()
    assert len(days) == 3 and all(x.id == 1 for x in days)


def test_interpolate_worked_example(spark):
    df = spark.createDataFrame([("a", i, v) for i, v in enumerate([None, 1.0, None, 3.0, None])],
                               "k string, t int, y double")
    got = [r.y for r in windows.interpolate(df, "k", "t", "y").orderBy("t").collect()]
    assert got == [None, 1.0, 2.0, 3.0, 3.0]


def test_capability_worked_example(spark):
    df = spark.createDataFrame([(80.0,), (85.0,), (90.0,)], "v double")
    r = capability(df, "csat", "v", 75.0).first()
    assert (r.cp, r.cpk, r.sigma_level) == (0.83, 0.67, 2.0)


def test_histogram_covers_all_values(spark):
    vals = [float(x) for x in range(61)]
    df = spark.createDataFrame([(v,) for v in vals], "aht double")
    h = equal_width_histogram(df, "aht", 6).orderBy("bin").collect()
    assert sum(r.cases for r in h) == len(vals) and len(h) == 6 and h[-1].cases == 11


def test_global_rank_matches_sort(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("ab"), rnd.random()) for _ in range(500)]
    df = spark.createDataFrame(rows, "g string, v double")
    ranked = global_rank(df, ["v"], by="g", num_partitions=4).collect()
    for g in "ab":
        mine = sorted((r.rank, r.v) for r in ranked if r.g == g)
        expect = list(enumerate(sorted(v for gg, v in rows if gg == g), 1))
        assert mine == expect


def test_anderson_darling_flags_skewed_data(spark):
    rnd = random.Random(5)
    normal = [(rnd.gauss(0, 1), rnd.expovariate(1.0)) for _ in range(400)]
    df = spark.createDataFrame(normal, "n double, e double")
    res = {r.column_name: r for r in anderson_darling(df, ["n", "e"]).collect()}
    assert res["n"].normal and not res["e"].normal


def _brute_betweenness(edges, nodes):
    """All shortest paths by exhaustive Dijkstra + path enumeration (tiny graphs only)."""
    adj = {u: {} for u in nodes}
    for u, v, w in edges:
        if u != v:
            adj[u][v] = min(w, adj[u].get(v, math.inf))

    def dist_from(s):
        d = {s: 0.0}
        todo = set(nodes)
        while todo:
            u = min(todo, key=lambda x: d.get(x, math.inf))
            todo.remove(u)
            if u not in d:
                break
            for v, w in adj[u].items():
                if d[u] + w < d.get(v, math.inf):
                    d[v] = d[u] + w
        return d

    dist = {s: dist_from(s) for s in nodes}

    def count_paths(s, t):
        if s == t:
            return {(): 1}
        return None

    score = {v: 0.0 for v in nodes}
    for s, t in itertools.permutations(nodes, 2):
        if t not in dist[s]:
            continue
        paths = []

        def walk(u, path):
            if u == t:
                paths.append(path)
                return
            for v, w in adj[u].items():
                if v in dist[s] and abs(dist[s][u] + w - dist[s][v]) < 1e-9 and v not in path:
                    walk(v, path + [v])
        walk(s, [s])
        for v in nodes:
            if v not in (s, t):
                score[v] += sum(1 for p in paths if v in p) / len(paths)
    n = len(nodes)
    return {v: (x / ((n - 1) * (n - 2)) if n >= 3 else 0.0) for v, x in score.items()}


def test_betweenness_chain(spark):
    e = spark.createDataFrame([("A", "B", 1), ("B", "C", 1)], "src string, dst string, weight long")
    got = {r.node: r.betweenness for r in graph.betweenness(e).collect()}
    assert got == {"A": 0.0, "B": 0.5, "C": 0.0}


def test_betweenness_matches_brute_force(spark):
    rnd = random.Random(11)
    nodes = list("ABCDEF")
    edges = [(u, v, rnd.randint(1, 4)) for u in nodes for v in nodes if u != v and rnd.random() < 0.4]
    e = spark.createDataFrame(edges, "src string, dst string, weight long")
    used = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    expect = _brute_betweenness(edges, used)
    got = {r.node: r.betweenness for r in graph.betweenness(e).collect()}
    assert set(got) == set(expect)
    for k in expect:
        assert math.isclose(got[k], expect[k], abs_tol=1e-9), (k, got[k], expect[k])


def test_transition_edges_and_cooccurrence(spark):
    df = spark.createDataFrame([(["A", "B", "A"],), (["C"],), (["A", "A", "B"],)], "p array<string>")
    loops = {(r.src, r.dst): r.weight for r in graph.transition_edges(df, "p").collect()}
    assert loops == {("A", "B"): 2, ("B", "A"): 1, ("C", "C"): 1, ("A", "A"): 1}
    plain = {(r.src, r.dst) for r in graph.transition_edges(df, "p", self_loops=False).collect()}
    assert ("C", "C") not in plain
    co = {(r.group_a, r.group_b): r.weight for r in graph.cooccurrence(df.limit(1).union(
        spark.createDataFrame([(["X", "X", "Y"],)], "p array<string>")), "p").collect()}
    assert co[("X", "Y")] == 2 and co[("Y", "X")] == 2


def test_louvain_finds_two_cliques(spark):
    left, right = list("abcd"), list("wxyz")
    edges = [(u, v, 5) for grp in (left, right) for u in grp for v in grp if u < v] + [("d", "w", 1)]
    e = spark.createDataFrame(edges, "src string, dst string, weight long")
    member = {r.node: r.community for r in graph.louvain(e).collect()}
    assert len({member[x] for x in left}) == 1 and len({member[x] for x in right}) == 1
    assert member["a"] != member["w"]


def test_kmeans_assignment_is_a_fixed_point(spark):
    rnd = random.Random(2)
    pts = [(i, rnd.gauss(c, 0.3), rnd.gauss(-c, 0.3)) for i in range(300) for c in [(i % 3) * 3.0]]
    df = spark.createDataFrame(pts, "_rid long, x double, y double").cache()
    k, assigned, centers, _ = ml.choose_k_by_cost_ratio(df, ["x", "y"], range(2, 6))
    rows = assigned.collect()
    means = {}
    for r in rows:
        means.setdefault(r.cluster, []).append((r.x, r.y))
    cent = {c: (sum(p[0] for p in v) / len(v), sum(p[1] for p in v) / len(v)) for c, v in means.items()}
    assert len(cent) == k
    for r in rows:
        d_own = (r.x - cent[r.cluster][0]) ** 2 + (r.y - cent[r.cluster][1]) ** 2
        assert all(d_own <= (r.x - c[0]) ** 2 + (r.y - c[1]) ** 2 + 1e-9 for c in cent.values())


def _six_columns(spark):
    rnd = random.Random(5)
    cols = list("abcdef")
    return spark.createDataFrame([[rnd.gauss(3.0 * (i % 4), 1.0) for _ in cols] for i in range(200)], cols), cols


def test_rounds_for_many_k_compile_no_large_expressions(spark):
    table, cols = _six_columns(spark)
    first = [list(r) for r in table.limit(10).collect()]
    spark.conf.set("spark.sql.codegen.fallback", "false")
    try:
        fits = ml.lloyd_many(table, cols, {k: first[:k] for k in range(2, 11)})
    finally:
        spark.conf.unset("spark.sql.codegen.fallback")
    x = np.array(table.collect())
    for centers, cost in fits.values():
        far = ((x[:, None] - np.array(centers)) ** 2).sum(axis=2)
        own = far.argmin(axis=1)
        assert np.allclose(centers, [x[own == c].mean(axis=0) for c in range(len(centers))])
        assert math.isclose(cost, far.min(axis=1).sum())


def test_quality_of_many_k_compiles_no_large_expressions(spark):
    table, cols = _six_columns(spark)
    first = [list(r) for r in table.limit(10).collect()]
    spark.conf.set("spark.sql.codegen.fallback", "false")
    try:
        found = ml.quality_of_each_k(table, cols, {k: first[:k] for k in range(2, 11)})
    finally:
        spark.conf.unset("spark.sql.codegen.fallback")
    x = np.array(table.collect())
    own = ((x[:, None] - np.array(first[:3])) ** 2).sum(axis=2).argmin(axis=1)
    pairs, scores = ((x[:, None] - x) ** 2).sum(axis=2), []
    for i, c in enumerate(own):
        a = pairs[i, own == c].sum() / max(1, (own == c).sum() - 1)
        b = min(pairs[i, own == o].mean() for o in range(3) if o != c)
        scores.append((b - a) / max(a, b) if (own == c).sum() > 1 else 0.0)
    assert math.isclose(found[3][0], np.mean(scores), rel_tol=1e-9)


def test_roc_auc_counts_ties_as_half(spark):
    df = spark.createDataFrame([(1, 3), (1, 2), (0, 2), (0, 1)], "y int, s int")
    pts = ml.roc_points(df, "y", "s").collect()
    assert math.isclose(pts[0].auc, (1 + 1 + 0.5 + 1) / 4)


def test_upsample_copies_reach_majority(spark):
    rows = [(str(i), 0) for i in range(10)] + [(f"m{i}", 1) for i in range(3)]
    df = spark.createDataFrame(rows, "id string, y int")
    out = ml.upsample_copies(df, "id", "y").collect()
    minority = [r.copies for r in out if r.label == 1]
    assert sum(minority) == 10 and set(minority) <= {3, 4}
    assert all(r.copies == 1 for r in out if r.label == 0)


def test_stratified_split_is_exact_per_class(spark):
    rows = [(str(i), i % 3 == 0) for i in range(300)]
    df = spark.createDataFrame(rows, "id string, y boolean").withColumn("y", F.col("y").cast("int"))
    train, test = ml.stratified_split(df, "id", "y", 0.7, seed=1)
    counts = {r.y: r["count"] for r in train.groupBy("y").count().collect()}
    assert counts == {1: 70, 0: 140} and test.count() == 90
