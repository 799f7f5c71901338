"""Whitening of embedding vectors: uncorrelated components of unit variance.

Vectors are first put on a grid of 1/256, so that sums and distances are exact.
The covariance is that of the distinct grid vectors; copies don't weigh more.
Its largest components come from :mod:`ledgerline.llm.contour_eigen`. The driver
holds sums and matrices over dimensions, never vectors.

Vectors that are null, empty, or hold null or non-finite entries are dropped. So
are those with another length than most have (the smallest one on a tie).
Repeated rows are all returned. Components without variance can't be whitened
and are left out; a table of equal vectors has no rows in the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import read, written
from ledgerline.llm.contour_eigen import largest_eigenpairs

COMPONENTS = 4
#: Grid steps per unit.
GRID = 256
#: Entries beyond this many grid steps count as it.
_FURTHEST = 1 << 40
_ROWS = 8192


def _usable(vector: Column) -> Column:
    """Whether every entry is a finite number; a null vector gives null."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return (F.size(vector) > 0) & ~bad


def _grid(vectors: pa.Array) -> np.ndarray:
    """Rows of whole grid steps, rounded down."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    return np.clip(np.floor(flat * float(GRID)), -_FURTHEST, _FURTHEST).astype("<i8")


def grid_vectors(rows: DataFrame) -> DataFrame:
    """Each distinct grid vector of ``rows.vector`` once, as the bytes of its entries in ``x``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [row.tobytes() for row in _grid(batch.column(0))] if len(batch) else []
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], ["x"])

    return rows.select("vector").mapInArrow(pack, "x binary").distinct()


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for at in range(0, len(batch), _ROWS):
            packed = batch.column(0).slice(at, _ROWS).to_pylist()
            yield np.frombuffer(b"".join(packed), dtype="<i8").reshape(len(packed), -1)


def grid_sums(fit: DataFrame) -> tuple[int, list[int]]:
    """Number of vectors and their exact sum in each dimension."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in _unpacked(batches):
            yield pa.RecordBatch.from_arrays([pa.array(range(x.shape[1]), pa.int32()), pa.array(x.sum(axis=0)),
                                              pa.array([len(x)] * x.shape[1], pa.int64())], ["d", "total", "n"])

    found = (fit.mapInArrow(add, "d int, total long, n long").groupBy("d")
             .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
             .orderBy("d").collect())  # one row per dimension
    return (found[0].n if found else 0), [int(r.total) for r in found]


def covariance(fit: DataFrame, n: int, mean: np.ndarray, onto: np.ndarray | None = None) -> np.ndarray:
    """Covariance, with divisor ``n``, of the vectors less ``mean``, projected on the columns of ``onto`` if given.

    Each partition adds up one matrix; their rows are then summed in parallel.
    """
    size = len(mean) if onto is None else onto.shape[1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for x in _unpacked(batches):
            y = x - mean if onto is None else (x - mean) @ onto
            total += y.T @ y
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(list(total))], ["d", "row"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[int, np.ndarray] = {}
        for batch in batches:
            for d, row in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows[d] = rows.get(d, 0.0) + row.values.to_numpy()
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.int32()), pa.array(list(rows.values()))],
                                             ["d", "row"])

    kind = "d int, row array<double>"
    matrix = np.zeros((size, size))
    for found in fit.mapInArrow(products, kind).repartition("d").mapInArrow(add, kind).collect():
        matrix[found.d] = found.row
    return matrix / n


def whiten(vectors: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component.

    ``vectors`` has ``id`` and ``vector``. Returns ``id, component`` (from 1, by
    falling variance), ``n`` distinct grid vectors, ``deviation`` (sum over
    dimensions of the squares of ``n`` times the entry less the dimension's sum;
    null beyond the range of a long), ``whitened``, ``explained`` (share of the
    variance) and ``identity_error`` (how far the covariance of the whitened
    vectors is from the identity).
    """
    rows = vectors.select("id", F.col("vector").cast("array<double>").alias("vector")).filter(_usable(F.col("vector")))
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.filter(F.size("vector") == (usual.size if usual else 0))
    fit = written(grid_vectors(rows))
    n, sums = grid_sums(fit)
    mean = np.array([s / n for s in sums])
    matrix = covariance(fit, n, mean) if n else np.zeros((0, 0))
    values, columns = largest_eigenpairs(matrix, most)
    onto = columns / np.sqrt(values)
    error = float(np.abs(covariance(fit, n, mean, onto) - np.eye(len(values))).max()) if len(values) else 0.0
    explained = values / np.trace(matrix) if len(values) else values
    wrapped = np.array([(s + (1 << 63)) % (1 << 64) - (1 << 63) for s in sums], dtype=np.int64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), _ROWS):
                batch = whole.slice(at, _ROWS)
                x, k = _grid(batch.column(1)), len(values)
                centred = x - mean
                far = n * n * (centred * centred).sum(axis=1) >= 2.0 ** 62.99
                with np.errstate(over="ignore"):  # whole numbers wrap, and so end right where the result fits
                    deviation = ((n * x - wrapped) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), k))),
                     pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                     pa.array(np.full(len(x) * k, n, dtype=np.int64)),
                     pa.array(np.repeat(deviation, k), mask=np.repeat(far, k)),
                     pa.array((centred @ onto).ravel()), pa.array(np.tile(explained, len(x))),
                     pa.array(np.full(len(x) * k, error))],
                    ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(project, f"id {kind}, component int, n long, deviation long, whitened double, "
                                    "explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first four whitened components of all ``embeddings``."""
    table = read(spark, root, "embeddings")
    return whiten(table.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))).withColumnRenamed(
        "id", "vec_id")
