"""K-means on integer vectors, using lookup tables to compute distances.

Quantised vectors have few distinct values per dimension. In every iteration, a task precomputes the squared difference
between each centroid and each distinct value in its block of vectors. A vector's distances are then the sum of one row
from each dimension's table. The tables are never larger than the block's distance matrix, whatever the values.

All arithmetic is exact, so the result does not depend on partitioning or task retries. Vectors are not shuffled:
each task emits one partial sum per cluster and dimension, regardless of the cluster's size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    lit,
    sha2,
    size,
    try_sum,
    when,
)
from pyspark.sql.types import IntegralType

from marketloop.llm.steps import apply_arrow_udf, stored
from marketloop.llm.vectors import is_bounded, vectors_to_matrix, restore_nulls

# Caps the centroid matrix, which is collected and broadcast in every iteration, at 32 MB.
MAX_CENTROID_CELLS = 1 << 22

# Blocks are sized so that their vector-to-centroid distance matrix has about this many entries.
DISTANCES_PER_BLOCK = 1 << 20


def fit_centroids(
    vectors: DataFrame,
    column: str,
    dimensions: int,
    *,
    clusters: int = 16,
    rounds: int = 3,
    seed: int = 1,
    key: str = "vec_id",
) -> np.ndarray:
    """One row of whole numbers per centroid, after that many ``rounds`` over all vectors.

    Centroids start as the vectors with the least SHA-256 of ``<seed>:<key>``, in that order; rows without a key come
    last, and rows with the same one go by their vectors. A round assigns every vector to its nearest centroid and
    moves each centroid to the mean of its vectors, rounded down. One without vectors stays. Once a round moves none,
    no later one would, so those are not run.

    A vector is left out if it is null, has another length, or holds a null or an entry too large for exact distances.
    Repeated rows each count. Fewer vectors than ``clusters`` give as many centroids, so no rows give none.
    Other columns are ignored.
    """
    if min(clusters, dimensions) < 1 or clusters * dimensions > MAX_CENTROID_CELLS:
        raise ValueError(
            f"clusters * dimensions must be from 1 to {MAX_CENTROID_CELLS}"
        )
    points = stored(
        vectors.select(
            col(key).alias("key"),
            _valid_vector_or_null(vectors, column, dimensions).alias("vector"),
        )
    )
    points = points.where("vector IS NOT NULL")
    key_hash = sha2(concat(lit(f"{seed}:"), col("key").cast("string")), 256)
    initial = (
        points.orderBy(key_hash.asc_nulls_last(), "vector").limit(clusters).toArrow()
    )
    centroids = vectors_to_matrix(
        initial["vector"].combine_chunks(), dimensions, np.int64
    )
    for _ in range(rounds if len(centroids) else 0):
        previous = centroids
        centroids = _moved(points.select("vector"), centroids)
        if np.array_equal(previous, centroids):
            break
    return centroids


def assign_clusters(
    vectors: DataFrame, centroids: np.ndarray, column: str
) -> DataFrame:
    """Add each row's nearest ``cluster`` (the lowest index on a tie) and its squared ``distance`` to that centroid.

    Both are null for vectors that :func:`fit_centroids` skips, and for all rows if there are no centroids. Duplicate
    rows are preserved, and empty input gives empty output. Other columns pass through; existing ``cluster`` and
    ``distance`` columns are overwritten.
    """
    nearest = lit(None).cast(result_type := "struct<cluster: int, distance: long>")
    if len(centroids):
        centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)
        nearest = apply_arrow_udf(
            partial(_assign_cluster_batches, centroids_bc),
            result_type,
            _valid_vector_or_null(vectors, column, centroids.shape[1]),
        )
    return vectors.withColumns(
        {"cluster": nearest["cluster"], "distance": nearest["distance"]}
    )


def summarize_clusters(assigned: DataFrame) -> DataFrame:
    """Return each non-empty ``cluster`` with its ``members`` count and ``inertia`` (distance sum, null on overflow)."""
    by_cluster = assigned.where("cluster IS NOT NULL").groupBy("cluster")
    return by_cluster.agg(
        count("*").alias("members"), try_sum("distance").alias("inertia")
    )


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centroid (the first on a tie) and the squared distance to it."""
    clusters = np.empty(len(points), np.int32)
    min_distances = np.empty(len(points), np.int64)
    block_size = max(DISTANCES_PER_BLOCK // len(centroids), 1)
    for block in (
        slice(start, start + block_size) for start in range(0, len(points), block_size)
    ):
        distances = np.zeros((len(points[block]), len(centroids)), np.int64)
        for point_coords, centroid_coords in zip(points[block].T, centroids.T):
            codes, uniques = pd.factorize(point_coords)
            lookup_table = np.square(uniques[:, None] - centroid_coords)
            distances += lookup_table.take(codes, axis=0)
        clusters[block], min_distances[block] = distances.argmin(1), distances.min(1)
    return clusters, min_distances


def _valid_vector_or_null(vectors: DataFrame, column: str, dimensions: int) -> Column:
    """Return the vector if it has the right length and its squared distances cannot overflow a long, else null."""
    if not isinstance(vectors.schema[column].dataType.elementType, IntegralType):
        raise TypeError(
            f"{column} must hold whole numbers; see marketloop.llm.vectors.quantised"
        )
    is_valid = (size(column) == dimensions) & is_bounded(
        column, math.isqrt(2**63 // dimensions) // 2
    )
    return when(is_valid, col(column))


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    centroids_bc = points.sparkSession.sparkContext.broadcast(centroids)
    sums = points.mapInArrow(
        partial(_cluster_sums, centroids_bc), "cell long, total long, members long"
    )
    cells = sums.groupBy("cell").agg(
        expr("sum(total::decimal(28)) AS total"), expr("sum(members) AS members")
    )
    means = cells.selectExpr(
        "cell", "(total - pmod(total, members)) DIV members AS mean"
    ).toArrow()
    centroids_bc.unpersist()
    updated = centroids.copy()
    updated.flat[means["cell"].to_numpy()] = means["mean"].to_numpy()
    return updated


def _cluster_sums(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    centroids = shared.value
    totals, counts = np.zeros((2, *centroids.shape), np.int64)
    for batch in batches:
        points = vectors_to_matrix(batch["vector"], centroids.shape[1], np.int64)
        clusters, _ = find_nearest_centroids(points, centroids)
        np.add.at(totals, clusters, points)
        counts += np.bincount(clusters, minlength=len(centroids))[:, None]
    cells = np.flatnonzero(counts)
    yield pa.record_batch(
        {"cell": cells, "total": totals.flat[cells], "members": counts.flat[cells]}
    )


def _assign_cluster_batches(
    shared: Broadcast, arrays: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    centroids = shared.value
    for vectors in arrays:
        nearest = find_nearest_centroids(
            vectors_to_matrix(vectors, centroids.shape[1], np.int64), centroids
        )
        yield restore_nulls(
            pa.StructArray.from_arrays(nearest, ["cluster", "distance"]), vectors
        )
