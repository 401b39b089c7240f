"""Training utilities for small classifiers: bounded stratified sampling and an Adam optimiser."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, col, xxhash64

from marketloop.llm.steps import stored
from marketloop.operators.ordering import top_n_per_group


def collect_balanced_sample(
    examples: DataFrame, label_col: str, per_label: int, limit: int
) -> pa.Table:
    """Collect up to ``per_label`` distinct examples per label and up to ``limit`` in total.

    Rows are selected and ordered by content hash, so the sample does not depend on partitioning. Each label's
    approximate distinct count sets a hash cutoff, and only rows below it are shuffled, even for very common labels.
    """
    counts = stored(
        examples.groupBy(label_col).agg(
            approx_count_distinct(xxhash64(*examples.columns)).alias("kinds")
        )
    )
    hashed = examples.withColumn("draw", xxhash64(*examples.columns)).join(
        counts, label_col
    )
    candidates = hashed.filter(
        (col("draw") / 2.0**64 + 0.5) * col("kinds") <= 2 * per_label + 50
    ).drop("kinds")
    ranked = top_n_per_group(
        candidates.distinct(), label_col, ["draw"], per_label, "place"
    )
    return (
        ranked.orderBy("place", "draw")
        .limit(limit)
        .drop("place", "draw")
        .toArrow()
        .combine_chunks()
    )


def minimise_with_adam(
    weights: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update ``weights`` in place using Adam (Kingma and Ba, 2015), with linear learning rate decay to zero."""
    first_moments = [np.zeros_like(param) for param in weights]
    second_moments = [np.zeros_like(param) for param in weights]
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for param, gradient, m, v in zip(
            weights, gradient_fn(), first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient * gradient - v)
            param -= step_size * m / (np.sqrt(v) + 1e-6)
