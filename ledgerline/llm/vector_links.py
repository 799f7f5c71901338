"""Near-duplicate vectors by int8 tile products with proven error bounds.

Equal vectors are merged first. The rest are dealt into blocks, and every pair
of blocks is one tile. A tile multiplies vectors rounded to 8 bits; each vector
knows the norm of its rounding error, which bounds the error of every product.
Only pairs whose product could reach the threshold are computed again in double
precision, so the links are exact. A tile returns counts and a spanning forest
of its links, never the links themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import connected_components, read, written

THRESHOLD = 0.95
BLOCK = 4096
_STRIP = 512


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes, scale and norm of the rounding error of each unit vector."""
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    codes = np.rint(unit / scale).astype(np.int8)
    return codes, scale[:, 0], np.linalg.norm(unit - codes * scale, axis=1)


def tile_links(left: np.ndarray, right: np.ndarray, threshold: float, same: bool):
    """Yield (rows, columns) of the pairs whose cosine reaches ``threshold``; of one block, each pair once."""
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (left, right))
    (qa, sa, ea), (qb, sb, eb) = quantise(a), quantise(b)
    # products of 8-bit integers are exact in single precision up to 1040 dimensions
    exact = np.float32 if a.shape[1] <= 1040 else np.float64
    wide = qb.astype(exact).T
    for k in range(0, len(a), _STRIP):
        rows = slice(k, k + _STRIP)
        about = (qa[rows].astype(exact) @ wide) * (sa[rows, None] * sb[None]).astype(exact)
        # |xy - x'y'| <= |x'||y - y'| + |x - x'||y|, and a little for the scaling in single precision
        slack = float(((1 + ea[rows].max()) * eb.max() + ea[rows].max()) + 1e-5)
        i, j = np.nonzero(about >= threshold - slack)
        if same:
            i, j = i[j > i + k], j[j > i + k]
        for c in range(0, len(i), 1 << 17):
            x, y = i[c:c + (1 << 17)] + k, j[c:c + (1 << 17)]
            real = np.einsum("nd,nd->n", a[x], b[y]) >= threshold
            yield x[real], y[real]


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest node that each of ``n`` nodes reaches over the links (a, b)."""
    root = np.arange(n)
    while True:
        old = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == old).all():
            return root


def _tile(threshold: float):
    def run(key, table):
        one, two = key[0].as_py(), key[1].as_py()
        table = table.combine_chunks().sort_by("vec_id")
        ids, copies, block = (table.column(c).to_numpy() for c in ("vec_id", "copies", "block"))
        flat = np.concatenate([np.frombuffer(x, "<f8") for x in table.column("vector").to_pylist()])
        vectors = flat.reshape(len(ids), -1)
        left, right = np.flatnonzero(block == one), np.flatnonzero(block == two)
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        if len(left) and len(right):
            for i, j in tile_links(vectors[left], vectors[right], threshold, one == two):
                i, j = left[i], right[j]
                links += np.bincount(i, copies[j], len(ids)).astype(np.int64)
                links += np.bincount(j, copies[i], len(ids)).astype(np.int64)
                if len(i):
                    a, b = np.concatenate([i, np.arange(len(ids))]), np.concatenate([j, root])
                    root = _roots(len(ids), a, b)
        some = np.flatnonzero(links)
        return pa.table({"vec_id": ids[some], "links": links[some], "root": ids[root[some]]})

    return run


def vector_links(vectors: DataFrame, threshold: float = THRESHOLD, block: int = BLOCK) -> DataFrame:
    """One row per ``vec_id``: ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked when their cosine in double precision is
    ``threshold`` or more. ``component_id`` is the smallest ``vec_id`` that links
    reach, itself included, and the vector with that id is kept. Vectors that
    are null, empty, zero or hold null or non-finite components have no links,
    nor do vectors of different lengths. Rows repeated with one ``vec_id`` are
    one vector, the smallest by value. Rows without ``vec_id`` are left out.
    """
    rows = (vectors.filter("vec_id is not null")
            .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
            .agg(F.min(F.col("embedding").cast("array<double>")).alias("vector")))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    rows = written(rows.withColumn("vector", F.when(sound, F.col("vector"))))
    distinct = written(rows.filter("vector is not null").groupBy("vector")
                       .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))

    sizes = distinct.groupBy(F.size("vector").alias("dim")).count().collect()  # a row per vector length
    links = None
    for dim, n in sizes:
        blocks = -(-n // block)
        packed = F.col("vector")
        own = (distinct.filter(F.size("vector") == dim)
               .select("vec_id", "copies", packed.alias("vector"),
                       F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")))
        tiles = (_packed(own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
                 .withColumn("one", F.least("block", "other")).withColumn("two", F.greatest("block", "other"))
                 .drop("other"))
        found = tiles.groupBy("one", "two").applyInArrow(_tile(threshold), "vec_id long, links long, root long")
        links = found if links is None else links.unionByName(found)
    if links is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    links = written(links)
    components = connected_components(links.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = written(distinct.join(counts, "vec_id", "left")
                     .join(components, F.col("vec_id") == F.col("node"), "left")
                     .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                             F.coalesce("component", "vec_id").alias("component")))
    return (rows.join(groups, "vector", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def _packed(rows: DataFrame) -> DataFrame:
    """The vectors as bytes, which tiles read without a conversion of each number."""
    def run(batches):
        for batch in batches:
            lists = batch.column("vector")
            flat, ends = lists.flatten().to_numpy(zero_copy_only=False), np.diff(lists.offsets.to_numpy()).cumsum()
            parts = [x.astype("<f8").tobytes() for x in np.split(flat, ends[:-1])] if len(lists) else []
            yield batch.set_column(batch.schema.get_field_index("vector"), "vector", pa.array(parts, pa.binary()))

    return rows.mapInArrow(run, "vec_id long, copies long, vector binary, block int")


def embedding_links(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of the whole ``embeddings`` table, whatever the labels."""
    return vector_links(read(spark, root, "embeddings"))
