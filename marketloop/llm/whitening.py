"""PCA whitening: project embeddings onto their principal components and scale each component to unit variance.

Spark computes the mean first and then sums the mean-centred outer products, so a large common offset causes no loss
of precision. Only the resulting d x d matrix is collected to the driver. Its leading eigenpairs come from
:mod:`marketloop.llm.eigen`, and the projection matrix is broadcast and applied without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, posexplode, size, try_sum, when

from marketloop.llm.eigen import leading_eigenpairs
from marketloop.llm.steps import apply_arrow_udf, stored
from marketloop.llm.vectors import (
    is_bounded,
    vectors_to_matrix,
    most_common_dimension,
    restore_nulls,
)

# Caps the collected covariance matrix and the broadcast projection matrix at 128 MB each.
MAX_DIMENSIONS = 4096

# Entries below this magnitude can be squared and summed without overflow.
MAX_ENTRY = 1e140

# Variance below this fraction of the total is rounding noise, which whitening would only amplify.
LEAST_VARIANCE_SHARE = 1e-11


@dataclass(frozen=True)
class WhiteningModel:
    """Whitening parameters fitted on ``count`` distinct vectors.

    ``sums`` are exact for integer input, or ``None`` where a sum overflows a long. ``components`` has one unit-norm
    row per entry of ``variances``, which is in descending order. ``identity_error`` is the maximum absolute
    difference between the identity matrix and the measured covariance of the whitened training vectors.
    """

    count: int
    sums: tuple[int | float | None, ...]
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def fit_whitening(
    vectors: DataFrame, column: str = "embedding", *, components: int = 16
) -> WhiteningModel:
    """Fit up to ``components`` principal components on the distinct vectors of an array column.

    Vectors are deduplicated so that duplicates cannot bias the components; each task drops its own duplicates before
    the shuffle. A vector is skipped if it is null, contains a null, non-finite or excessively large entry, or does not
    have the most common dimension. Zero-variance directions are dropped, so empty input or a single vector yields no
    components. Tied variances get an arbitrary orthonormal basis of their eigenspace. Other columns are ignored.
    """
    if components < 1:
        raise ValueError("Ask for at least one component")
    distinct_vectors = stored(
        vectors.select(col(column).alias("vector"))
        .distinct()
        .filter(is_bounded("vector", MAX_ENTRY))
    )
    if (
        dimensions := most_common_dimension(distinct_vectors, "vector")
    ) > MAX_DIMENSIONS:
        raise ValueError(
            f"Vectors may have up to {MAX_DIMENSIONS} dimensions, not {dimensions}"
        )
    if not dimensions:
        return WhiteningModel(0, (), np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)

    training_vectors = distinct_vectors.filter(size("vector") == dimensions)
    dimension_stats = (
        training_vectors.select(posexplode("vector"))
        .groupBy("pos")
        .agg(F.count("*"), try_sum("col"), avg("col"))
    )
    _, (count, *_), sums, mean = zip(*sorted(dimension_stats.collect()))
    covariance = compute_covariance(training_vectors, np.array(mean), count)
    variances, eigenvectors = leading_eigenpairs(covariance, components)
    has_variance = variances > LEAST_VARIANCE_SHARE * covariance.trace()
    model = WhiteningModel(
        count,
        sums,
        np.array(mean),
        eigenvectors[has_variance],
        variances[has_variance],
        float(covariance.trace()),
    )
    if not has_variance.any():
        return model
    whitened_cov = compute_covariance(
        whiten(training_vectors, model, "vector").select("whitened"),
        np.zeros(has_variance.sum()),
        count,
    )
    return replace(
        model,
        identity_error=float(np.abs(whitened_cov - np.eye(len(whitened_cov))).max()),
    )


def whiten(
    vectors: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add a ``whitened`` column with each vector's projection onto the model's components, in standard deviations.

    The result is null for vectors that fitting would skip as invalid. Duplicate rows are preserved, and empty input
    gives empty output. Other columns pass through; an existing ``whitened`` column is overwritten.
    """
    if not model.count:
        return vectors.withColumn("whitened", lit(None).cast("array<double>"))
    broadcast_params = vectors.sparkSession.sparkContext.broadcast(
        (model.mean, model.components.T / np.sqrt(model.variances))
    )
    valid_vector = when(
        is_bounded(column, MAX_ENTRY) & (size(column) == len(model.mean)), col(column)
    )
    return vectors.withColumn(
        "whitened",
        apply_arrow_udf(
            partial(_project_batches, broadcast_params), "array<double>", valid_vector
        ),
    )


def compute_covariance(
    vectors: DataFrame, centre: np.ndarray, count: int
) -> np.ndarray:
    """Compute the population covariance of ``count`` vectors whose mean is approximately ``centre``.

    Each task emits the upper triangle of its summed outer products, and Spark sums these element-wise. Appending a
    constant coordinate also captures the sum of the deviations, which corrects for rounding error in ``centre``.
    """
    partial_sums = vectors.mapInArrow(
        partial(_centred_products, centre), "cell long, total double"
    )
    cell_totals = (
        partial_sums.groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("cell")
    )
    moments = np.zeros((len(centre) + 1,) * 2)
    upper_indices = np.triu_indices(len(moments))
    moments[upper_indices] = moments.T[upper_indices] = (
        cell_totals["total"].to_numpy() / count
    )
    return moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])


def _centred_products(
    centre: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((len(centre) + 1,) * 2)
    for batch in batches:
        centred = np.column_stack(
            [
                vectors_to_matrix(batch.column(0), len(centre), float) - centre,
                np.ones(len(batch)),
            ]
        )
        totals += centred.T @ centred
    if totals[-1, -1]:
        upper_triangle = totals[np.triu_indices(len(totals))]
        yield pa.record_batch(
            {"cell": np.arange(len(upper_triangle)), "total": upper_triangle}
        )


def _project_batches(
    shared: Broadcast, arrays: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    mean, projection = shared.value
    for vectors in arrays:
        whitened = (vectors_to_matrix(vectors, len(mean), float) - mean) @ projection
        offsets = projection.shape[1] * np.arange(len(whitened) + 1)
        yield restore_nulls(
            pa.ListArray.from_arrays(offsets, whitened.ravel()), vectors
        )
