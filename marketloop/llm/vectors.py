"""Helpers for validating array columns as fixed-dimension vectors and converting them to matrices on executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    desc,
    floor,
    forall,
    lit,
    transform,
    when,
)


def is_bounded(vector: Column | str, bound: float) -> Column:
    """Return true if the vector is non-null and every element is a number of magnitude below ``bound``, else false."""
    return coalesce(
        forall(vector, lambda x: F.abs(x.cast("double")) < float(bound)), lit(False)
    )


def quantise_vector(vector: Column | str, scale: int, zero_point: int = 0) -> Column:
    """Quantise each element ``x`` to the integer ``floor(scale * x) + zero_point``.

    Returns null if any element is null, non-finite, or too large for a double to represent the result exactly.
    """
    quantised = transform(
        vector, lambda x: floor(scale * x.cast("double")) + zero_point
    )
    return when(is_bounded(vector, (2**53 - abs(zero_point)) / scale), quantised)


def most_common_dimension(df: DataFrame, column: str) -> int:
    """Return the most common length among non-empty vectors (the smallest on a tie), or 0 if there are none."""
    length_counts = (
        df.groupBy(array_size(column).alias("length")).count().filter("length > 0")
    )
    most_common = length_counts.orderBy(desc("count"), "length").first()
    return most_common["length"] if most_common else 0


def vectors_to_matrix(vectors: pa.Array, dimensions: int, dtype) -> np.ndarray:
    """Stack the non-null vectors as the rows of a matrix. Each must have length ``dimensions``."""
    return (
        vectors.flatten().to_numpy().astype(dtype, copy=False).reshape(-1, dimensions)
    )


def restore_nulls(results: pa.Array, vectors: pa.Array) -> pa.Array:
    """Align results for the rows of :func:`vectors_to_matrix` with ``vectors``, inserting null for each null vector."""
    null_mask = vectors.is_null().to_numpy(False)
    return results.take(pa.array(np.cumsum(~null_mask) - 1, mask=null_mask))
