"""Hand-off graph operators over DataFrames.

Paths are arrays of node names per case. Edges come from one distributed
aggregate of consecutive pairs; graph algorithms then iterate joins over the
(small, aggregated) edge table, checkpointing each round to keep lineage short.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import scratch_root


def path_pairs(path: F.Column, self_loops: bool = True) -> F.Column:
    """Array of (src, dst) structs of consecutive elements; a one-step path gives a self-loop."""
    n = F.size(path)
    head = F.slice(path, 1, F.greatest(n - 1, F.lit(0)))
    pairs = F.transform(head, lambda x, i: F.struct(x.alias("src"), F.element_at(path, i + 2).alias("dst")))
    if self_loops:
        loop = F.array(F.struct(F.element_at(path, 1).alias("src"), F.element_at(path, 1).alias("dst")))
        pairs = F.when(n == 1, loop).otherwise(pairs)
    return pairs


def transition_edges(df: DataFrame, path: str, measures: dict[str, F.Column] | None = None,
                     self_loops: bool = True) -> DataFrame:
    """Weighted directed edges (src, dst, weight, measure sums) from per-row paths."""
    measures = measures or {}
    pairs = df.select(F.explode(path_pairs(F.col(path), self_loops)).alias("_e"),
                      *[m.alias(k) for k, m in measures.items()])
    return pairs.groupBy(F.col("_e.src").alias("src"), F.col("_e.dst").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight"), *[F.sum(k).cast("long").alias(k) for k in measures])


def degrees(edges: DataFrame) -> DataFrame:
    """In + out degree per node over distinct edges (a self-loop adds 2)."""
    ends = edges.select(F.col("src").alias("node")).unionAll(edges.select(F.col("dst").alias("node")))
    return ends.groupBy("node").agg(F.count(F.lit(1)).alias("degree"))


def _checkpointed(df: DataFrame) -> DataFrame:
    scratch_root(df.sparkSession)
    return df.checkpoint()


def betweenness(edges: DataFrame, length: F.Column | None = None, max_rounds: int | None = None,
                sources: int | None = None, seed: int = 42) -> DataFrame:
    """Directed betweenness centrality (Brandes' definition) by iterated joins.

    ``edges`` has (src, dst, weight). ``length`` is the edge length column
    expression (default: the weight itself). Three fixed-point phases, each a
    join + aggregate per round over (source, node) pairs:
    shortest distances (Bellman-Ford relaxation), path counts along the
    shortest-path DAG, and dependency accumulation. Result: (node, betweenness)
    normalised by (n - 1)(n - 2).

    The exact result takes a row per pair of connected nodes. For a large graph,
    ``sources`` starts paths at that many nodes only, drawn by a hash, and scales
    the result up. ``std_error`` then estimates each node's error; it is too small
    for minor nodes, which few of the drawn starts have paths through.
    ``error_bound`` holds for any node with a confidence of 95 % (Hoeffding).
    """
    length = F.col("weight").cast("double") if length is None else length
    e = (edges.filter(F.col("src") != F.col("dst"))
         .groupBy("src", "dst").agg(F.min(length).alias("len")))
    e = _checkpointed(e)
    nodes = _checkpointed(edges.select(F.col("src").alias("node"))
                          .union(edges.select(F.col("dst").alias("node"))).distinct())
    n = nodes.count()
    rounds = max_rounds or max(n, 1)
    eps = 1e-9

    # Phase 1: distances d(s, v).
    sampled = sources is not None and 1 < sources < n
    starts = nodes.orderBy(F.xxhash64(F.lit(seed), "node"), "node").limit(sources) if sampled else nodes
    dist = starts.select(F.col("node").alias("s"), F.col("node").alias("v"), F.lit(0.0).alias("d"))
    dist = _checkpointed(dist)
    for _ in range(rounds):
        cand = (dist.join(e.withColumnRenamed("src", "v"), "v")
                .select("s", F.col("dst").alias("v"), (F.col("d") + F.col("len")).alias("d")))
        new = _checkpointed(dist.unionByName(cand).groupBy("s", "v").agg(F.min("d").alias("d")))
        changed = (new.join(dist.withColumnRenamed("d", "d0"), ["s", "v"], "left")
                   .filter(F.col("d0").isNull() | (F.col("d") < F.col("d0") - eps)).limit(1).count())
        dist = new
        if changed == 0:
            break

    # Shortest-path DAG: (s, u, v) with d(s,u) + len(u,v) = d(s,v).
    du = dist.select("s", F.col("v").alias("u"), F.col("d").alias("du"))
    dv = dist.select("s", "v", F.col("d").alias("dv"))
    hop = e.select(F.col("src").alias("u"), F.col("dst").alias("v"), "len")
    dag = (du.join(hop, "u").join(dv, ["s", "v"])
           .filter(F.abs(F.col("du") + F.col("len") - F.col("dv")) <= eps * F.greatest(F.lit(1.0), F.col("dv")))
           .select("s", "u", "v"))
    dag = _checkpointed(dag)

    # Phase 2: path counts sigma(s, v).
    base = dist.select("s", "v", F.when(F.col("s") == F.col("v"), 1.0).otherwise(0.0).alias("sigma"))
    sigma = _checkpointed(base)
    for _ in range(rounds):
        inflow = (dag.join(sigma.withColumnRenamed("v", "u"), ["s", "u"])
                  .groupBy("s", "v").agg(F.sum("sigma").alias("inflow")))
        new = _checkpointed(base.join(inflow, ["s", "v"], "left").select(
            "s", "v", (F.col("sigma") + F.coalesce(F.col("inflow"), F.lit(0.0))).alias("sigma")))
        changed = (new.join(sigma.withColumnRenamed("sigma", "s0"), ["s", "v"])
                   .filter(F.abs(F.col("sigma") - F.col("s0")) > eps).limit(1).count())
        sigma = new
        if changed == 0:
            break

    # Phase 3: dependencies delta(s, v) = sum over DAG children w of sigma_v/sigma_w (1 + delta_w).
    sv = sigma.select("s", F.col("v").alias("u"), F.col("sigma").alias("sig_u"))
    sw = sigma.select("s", "v", F.col("sigma").alias("sig_v"))
    dag_w = _checkpointed(dag.join(sv, ["s", "u"]).join(sw, ["s", "v"])
                          .select("s", "u", "v", (F.col("sig_u") / F.col("sig_v")).alias("frac")))
    delta = _checkpointed(dist.select("s", "v", F.lit(0.0).alias("delta")))
    for _ in range(rounds):
        contrib = (dag_w.join(delta.withColumnRenamed("delta", "dw"), ["s", "v"])
                   .groupBy("s", F.col("u").alias("v"))
                   .agg(F.sum(F.col("frac") * (F.lit(1.0) + F.col("dw"))).alias("delta")))
        new = _checkpointed(dist.select("s", "v").join(contrib, ["s", "v"], "left")
                            .select("s", "v", F.coalesce(F.col("delta"), F.lit(0.0)).alias("delta")))
        changed = (new.join(delta.withColumnRenamed("delta", "d0"), ["s", "v"])
                   .filter(F.abs(F.col("delta") - F.col("d0")) > eps).limit(1).count())
        delta = new
        if changed == 0:
            break

    scale = float((n - 1) * (n - 2)) if n >= 3 else None
    score = (delta.filter(F.col("s") != F.col("v")).groupBy(F.col("v").alias("node"))
             .agg(F.sum("delta").alias("_b"), F.sum(F.col("delta") * F.col("delta")).alias("_b2")))
    out = nodes.join(score, "node", "left").fillna(0.0, ["_b", "_b2"])
    drawn = sources if sampled else n
    value = F.col("_b") * F.lit(n / drawn / scale) if scale else F.lit(0.0)
    if sources is None:
        return out.select("node", value.cast("double").alias("betweenness"))
    spread = F.greatest(F.col("_b2") - F.col("_b") * F.col("_b") / drawn, F.lit(0.0)) / max(drawn - 1, 1)
    error = F.sqrt(spread / drawn * (1 - drawn / n)) * F.lit(n / scale) if scale else F.lit(0.0)
    bound = math.sqrt(math.log(2 / 0.05) / (2 * drawn)) * n / (n - 1) if sampled else 0.0
    return out.select("node", value.cast("double").alias("betweenness"), error.cast("double").alias("std_error"),
                      F.lit(bound).alias("error_bound"))


def cooccurrence(df: DataFrame, items: str) -> DataFrame:
    """weight(a, b) = sum over rows of count(a) * count(b), a != b, from an array column.

    Pairs are formed inside each row with array functions (bounded by the
    row's distinct items), then summed by one aggregate.
    """
    arr = F.col(items)
    distinct = F.array_distinct(arr)
    counted = F.transform(distinct, lambda x: F.struct(
        x.alias("g"), F.size(F.filter(arr, lambda y: y == x)).alias("c")))
    pairs = F.flatten(F.transform(counted, lambda a: F.transform(
        F.filter(counted, lambda b: b["g"] != a["g"]),
        lambda b: F.struct(a["g"].alias("a"), b["g"].alias("b"), (a["c"] * b["c"]).alias("w")))))
    exploded = df.select(F.explode(pairs).alias("_p"))
    w = exploded.groupBy(F.col("_p.a").alias("group_a"), F.col("_p.b").alias("group_b")) \
        .agg(F.sum("_p.w").cast("long").alias("weight"))
    strength = w.groupBy("group_a").agg(F.sum("weight").alias("strength_a"))
    return w.join(strength, "group_a")


def _moved(comm: DataFrame, moves: DataFrame) -> DataFrame:
    return _checkpointed(comm.join(moves.select("node", "best"), "node", "left")
                         .select("node", F.coalesce("best", "comm").alias("comm")))


def _level_modularity(graph: DataFrame, strength: DataFrame, comm: DataFrame, m2: float) -> float:
    """Modularity of ``comm`` on one level's graph, which lists each edge from both ends."""
    ends = graph.join(comm.select(F.col("node").alias("u"), F.col("comm").alias("cu")), "u") \
        .join(comm.select(F.col("node").alias("v"), F.col("comm").alias("cv")), "v")
    inside = ends.filter(F.col("cu") == F.col("cv")).agg(F.sum("w")).first()[0] or 0.0
    totals = comm.join(strength, "node").groupBy("comm").agg(F.sum("k").alias("t"))
    return inside / m2 - (totals.agg(F.sum(F.col("t") * F.col("t"))).first()[0] or 0.0) / m2 ** 2


def _local_moves(graph: DataFrame, m2: float) -> tuple[DataFrame, bool]:
    """(communities, whether any node moved) once no node of this level gains by moving.

    Many nodes move at once, chosen by a hash. If that doesn't raise the
    modularity, because neighbours swapped places, fewer move, in the end only
    the one that gains most. So every round raises it, and the rounds end.
    """
    comm = _checkpointed(graph.select(F.col("u").alias("node")).distinct().withColumn("comm", F.col("node")))
    k = _checkpointed(graph.groupBy(F.col("u").alias("node")).agg(F.sum("w").alias("k")))
    quality, moved, turn = _level_modularity(graph, k, comm, m2), False, 0
    while True:
        cur = comm.join(k, "node")
        tot = cur.groupBy("comm").agg(F.sum("k").alias("tot"))
        nb = (graph.filter(F.col("u") != F.col("v"))
              .join(comm.select(F.col("node").alias("v"), F.col("comm").alias("c")), "v")
              .groupBy(F.col("u").alias("node"), "c").agg(F.sum("w").alias("k_in")))
        own = nb.join(cur, "node").filter(F.col("c") == F.col("comm")).select("node", F.col("k_in").alias("k_own"))
        gain = (F.col("k_in") - F.coalesce(F.col("k_own"), F.lit(0.0))
                - F.col("k") * (F.col("tot") - (F.col("tot_own") - F.col("k"))) / F.lit(m2))
        cand = (nb.join(cur, "node").filter(F.col("c") != F.col("comm"))
                .join(tot.withColumnRenamed("comm", "c"), "c")
                .join(tot.withColumnRenamed("tot", "tot_own"), "comm")
                .join(own, "node", "left").withColumn("gain", gain))
        best = _checkpointed(cand.filter(F.col("gain") > 1e-12).groupBy("node").agg(
            F.max_by("c", F.struct("gain", "c")).alias("best"), F.max("gain").alias("gain")))
        if best.isEmpty():
            return comm, moved
        for share in (2, 8, 32, None):
            turn += 1
            some = best.orderBy(F.desc("gain"), "node").limit(1) if share is None else \
                best.filter(F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(share)) == 0)
            trial = _moved(comm, some)
            reached = _level_modularity(graph, k, trial, m2)
            if reached > quality + 1e-13:
                comm, quality, moved = trial, reached, True
                break
        else:
            return comm, moved  # what is left to gain is rounding noise


def louvain(edges: DataFrame) -> DataFrame:
    """Community membership of an undirected weighted graph by modularity (Louvain).

    ``edges`` has (src, dst, weight); directions are merged by summing weights.
    Nodes move to the neighbouring community with the greatest gain until none
    gains; then communities become the nodes of the next level, until nothing
    moves there. Returns (node, community) with community labels being node names.
    """
    und = edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"), "weight")
    und = und.groupBy("a", "b").agg(F.sum("weight").cast("double").alias("w"))
    loop = F.when(F.col("a") == F.col("b"), 2.0).otherwise(1.0)  # both ends of a self-loop are at its node
    graph = _checkpointed(
        und.select(F.col("a").alias("u"), F.col("b").alias("v"), (F.col("w") * loop).alias("w"))
        .union(und.filter(F.col("a") != F.col("b")).select(F.col("b").alias("u"), F.col("a").alias("v"), "w")))
    m2 = graph.agg(F.sum("w")).first()[0] or 0.0  # = 2m counting both ends of every edge
    member = _checkpointed(graph.select(F.col("u").alias("node")).distinct().withColumn("super", F.col("node")))
    while m2:
        comm, moved = _local_moves(graph, m2)
        if not moved:
            break
        member = _checkpointed(member.join(comm.withColumnRenamed("node", "super"), "super")
                               .select("node", F.col("comm").alias("super")))
        cu, cv = (comm.select(F.col("node").alias(end), F.col("comm").alias(f"c{end}")) for end in "uv")
        graph = _checkpointed(graph.join(cu, "u").join(cv, "v")
                              .groupBy(F.col("cu").alias("u"), F.col("cv").alias("v")).agg(F.sum("w").alias("w")))
    return member.select("node", F.col("super").alias("community"))


def modularity(edges: DataFrame, membership: DataFrame) -> float:
    """Newman modularity Q of a partition of the undirected graph (scalar)."""
    und = edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"), "weight")
    und = und.groupBy("a", "b").agg(F.sum("weight").cast("double").alias("w"))
    m = und.agg(F.sum("w")).first()[0] or 0.0
    if m == 0:
        return 0.0
    ca = membership.select(F.col("node").alias("a"), F.col("community").alias("ca"))
    cb = membership.select(F.col("node").alias("b"), F.col("community").alias("cb"))
    inside = und.join(ca, "a").join(cb, "b").filter(F.col("ca") == F.col("cb")).agg(F.sum("w")).first()[0] or 0.0
    ends = und.select(F.col("a").alias("node"), "w").union(und.select(F.col("b").alias("node"), "w"))
    deg = ends.groupBy("node").agg(F.sum("w").alias("k")).join(membership, "node")
    tot = deg.groupBy("community").agg(F.sum("k").alias("t"))
    sq = tot.agg(F.sum(F.col("t") * F.col("t"))).first()[0] or 0.0
    return inside / m - sq / (4 * m * m)
