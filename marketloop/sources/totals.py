"""Incrementally maintained aggregates over an append-only table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloop.sources.store import Table

HIGH_WATER_MARK = "counted_up_to"


def merge_totals(
    totals_df: DataFrame, delta_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Sum two DataFrames of totals by key, preserving the column types of ``delta_df``."""
    sums = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in delta_df.schema
        if field.name not in keys
    ]
    return (
        totals_df.select(delta_df.columns)
        .unionByName(delta_df)
        .groupBy(*keys)
        .agg(*sums)
    )


def update_totals(
    totals: Table,
    source: Table,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    finalize: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Update ``totals`` incrementally, reading only the unprocessed rows of ``source``.

    ``aggregate`` computes additive columns per key, and ``finalize`` adds derived columns such as a mean.
    The high-water mark is committed atomically with the totals, so a failure at any point neither drops
    nor double-counts rows. If the source was rewritten, the totals are fully recomputed.
    """
    parts = list(source.version().parts)
    last_processed = totals.version().notes.get(HIGH_WATER_MARK)
    if parts and last_processed == parts[-1]:
        return
    if last_processed in parts:
        totals_df = merge_totals(
            totals.read(),
            aggregate(source.read(parts[parts.index(last_processed) + 1 :])),
            keys,
        )
    else:
        totals_df = aggregate(source.read(parts))
    totals.replace(finalize(totals_df), {HIGH_WATER_MARK: parts[-1] if parts else None})
