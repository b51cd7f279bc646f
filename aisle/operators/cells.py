"""Learning cell centres for bucketed vector search: spherical k-means on Spark.

Each Lloyd iteration is one distributed pass: tasks assign their vectors
(scaled to unit length) to the nearest of the broadcast centres and emit one
partial sum per cell; a grouped aggregation folds the partial sums per cell
(at most one row per input partition and cell), and the driver receives k
sums. Empty cells are re-seeded with the vectors farthest from their
centres, found with a bounded top-n. Iteration stops at a fixed point: the
centres no longer move, so every vector is at its nearest centre and every
centre is the unit-scaled mean of its vectors. An index that only needs good
centres, not a fixed point, can stop after a few passes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle.functions.vectors import list_matrix, nearest_centroids

DEFAULT_CELLS = 64
# Each pass brings the vectors closer to their centres, so training ends; this guards against a fault.
MAX_ITERATIONS = 2000
# Cells of a search index: the root of the number of vectors, so that a probe reads few of
# them at any size, up to what is broadcast as a table of centres.
MAX_INDEX_CELLS = 16_384
INDEX_PASSES = 12
# Centres that move less than this (max abs per value) count as converged.
TOLERANCE = 1e-10


def _unit(m: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(m, axis=1, keepdims=True)
    return np.divide(m, norms, out=np.zeros_like(m), where=norms > 0)


def _partial_sums(spark: SparkSession, vectors: DataFrame, centres: np.ndarray, dim: int) -> DataFrame:
    bc = spark.sparkContext.broadcast(centres)
    k = len(centres)

    def kernel(batches):
        c = bc.value
        sums = np.zeros((k, dim))
        counts = np.zeros(k, dtype=np.int64)
        for b in batches:
            if b.num_rows == 0:
                continue
            unit = _unit(list_matrix(b.column("embedding"), dim))
            cell = nearest_centroids(unit, c, 1)[0][:, 0]
            np.add.at(sums, cell, unit)
            counts += np.bincount(cell, minlength=k)
        used = np.nonzero(counts)[0]
        if len(used):
            yield pa.RecordBatch.from_arrays(
                [pa.array(used.astype(np.int32), pa.int32()), pa.array(counts[used], pa.int64()),
                 pa.array(list(sums[used]), pa.list_(pa.float64()))],
                names=["cell", "n", "s"])

    partial = vectors.select("embedding").mapInArrow(kernel, "cell int, n long, s array<double>")

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        total = np.sum(np.stack(pdf["s"].to_numpy()), axis=0)
        return pd.DataFrame({"cell": [int(pdf["cell"].iloc[0])], "n": [int(pdf["n"].sum())], "s": [total]})

    return partial.groupBy("cell").applyInPandas(fold, "cell int, n long, s array<double>")


def _farthest(spark: SparkSession, vectors: DataFrame, centres: np.ndarray, dim: int, n: int) -> np.ndarray:
    """The ``n`` distinct unit vectors with the lowest cosine to their nearest centre."""
    bc = spark.sparkContext.broadcast(centres)

    def kernel(batches):
        for b in batches:
            if b.num_rows == 0:
                continue
            unit = _unit(list_matrix(b.column("embedding"), dim))
            score = nearest_centroids(unit, bc.value, 1)[1][:, 0]
            yield pa.RecordBatch.from_arrays(
                [pa.array(score, pa.float64()), pa.array(list(np.round(unit, 6) + 0.0), pa.list_(pa.float64()))],
                names=["score", "unit"])

    scored = vectors.select("embedding").mapInArrow(kernel, "score double, unit array<double>")
    rows = scored.groupBy("unit").agg(F.min("score").alias("score")).orderBy("score", "unit").limit(n)
    return _unit(list_matrix(rows.toArrow()["unit"], dim))


def _seeds(vectors: DataFrame, k: int, dim: int) -> np.ndarray:
    """The first k vectors of distinct direction in hash order, as unit vectors.

    A bounded top-n (each task keeps its n smallest hashes) usually finds k
    distinct vectors among the first 4k; only when copies crowd them out is
    the whole table de-duplicated.
    """
    ordered = vectors.select("embedding").orderBy(F.xxhash64("embedding"), "embedding")
    seen: dict[bytes, np.ndarray] = {}
    for unit in _unit(list_matrix(ordered.limit(4 * k).toArrow()["embedding"], dim)):
        seen.setdefault((np.round(unit, 6) + 0.0).tobytes(), unit)
    picked = list(seen.values())
    if len(picked) < k:
        norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda t, x: t + x.cast("double") * x.cast("double")))
        directions = (vectors.select("embedding", norm.alias("norm")).groupBy(F.transform(
            "embedding", lambda x: F.round(x.cast("double") / F.greatest("norm", F.lit(1e-300)), 6) + 0.0).alias("direction"))
            .agg(F.min("embedding").alias("embedding")))
        first = directions.select("embedding").orderBy(F.xxhash64("embedding"), "embedding").limit(k)
        return _unit(list_matrix(first.toArrow()["embedding"], dim))
    return np.array(picked[:k]).reshape(-1, dim)


def _sums(spark: SparkSession, vectors: DataFrame, centres: np.ndarray, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum and number of the unit vectors nearest to each centre."""
    rows = _partial_sums(spark, vectors, centres, dim).toArrow()
    sums, sizes, cells = np.zeros_like(centres), np.zeros(len(centres), dtype=np.int64), rows["cell"].to_numpy()
    sums[cells], sizes[cells] = list_matrix(rows["s"], dim), rows["n"].to_numpy()
    return sums, sizes


def train_cells(spark: SparkSession, vectors: DataFrame, k: int = DEFAULT_CELLS, dim: int = 384,
                passes: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means over ``vectors`` (column ``embedding``); returns (centres, sizes).

    Starting centres are the first k distinct unit vectors in hash order, so
    a run is repeatable. k shrinks to the number of distinct vectors. Training
    ends at the fixed point, or after a number of ``passes``, when the centres are
    good but a cell may be empty.
    """
    centres = _seeds(vectors, k, dim)
    if len(centres) == 0:
        return centres, np.zeros(0, dtype=np.int64)
    for _ in range(passes or MAX_ITERATIONS):
        sums, sizes = _sums(spark, vectors, centres, dim)
        new = np.where(sizes[:, None] > 0, _unit(sums), centres)
        empty = np.flatnonzero(sizes == 0)
        if len(empty):
            far = _farthest(spark, vectors, centres, dim, len(empty))
            new[empty[:len(far)]] = far
        moved, centres = float(np.max(np.abs(new - centres))), new
        if moved <= TOLERANCE and not len(empty):
            return centres, sizes
    if passes is None:
        raise RuntimeError(f"cell training has not settled after {MAX_ITERATIONS} passes")
    return centres, _sums(spark, vectors, centres, dim)[1]


def index_cells(spark: SparkSession, vectors: DataFrame, dim: int = 384) -> DataFrame:
    """(cell_id, centroid) for a search index over ``vectors``: more cells the more vectors there are."""
    k = min(MAX_INDEX_CELLS, max(1, round(vectors.count() ** 0.5)))
    return cells_table(spark, *train_cells(spark, vectors, k, dim, INDEX_PASSES)).select("cell_id", "centroid")


def cells_table(spark: SparkSession, centres: np.ndarray, sizes: np.ndarray) -> DataFrame:
    """The learned centres as a (cell_id, centroid, size) table."""
    rows = [(i, [float(x) for x in centres[i].astype(np.float32)], int(sizes[i])) for i in range(len(centres))]
    return spark.createDataFrame(rows, "cell_id int, centroid array<float>, size long")
