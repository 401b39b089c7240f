"""Deduplication, top-N and row numbering that never move a whole table or all of a key's rows into one task."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    max_by,
    min_by,
    pmod,
    shiftright,
    xxhash64,
)

from marketloop.sources.scratch import materialize, materialize_with_metrics

SortOrder = Sequence[Column | str]

# Up to this limit, Spark by default applies the window group limit in each task before the shuffle.
PREFILTER_ROW_THRESHOLD = 1000

# Above that limit, each group is first split into this many hash buckets, which are filtered separately.
PREFILTER_BUCKETS = 1024

# Maximum number of 64-bit words to broadcast for bitmaps and key hashes.
MAX_BROADCAST_WORDS = 2_000_000


def first_per_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Keep the row with the smallest ``order_by`` for each key, using partial aggregation before the shuffle."""
    return _deduplicate_by_key(df, key, order_by, min_by)


def last_per_key(df: DataFrame, key: str, order_by: Column | str) -> DataFrame:
    """Keep the row with the largest ``order_by`` for each key, using partial aggregation before the shuffle."""
    return _deduplicate_by_key(df, key, order_by, max_by)


def first_per_key_low_shuffle(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Like :func:`first_per_key`, for stored input. If duplicates are few, only rows sharing a key hash are shuffled."""
    hashed = df.withColumn("_hash", xxhash64(key))
    duplicate_hashes = (
        hashed.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    duplicate_hashes, metrics = materialize_with_metrics(
        duplicate_hashes, words=count("*")
    )
    if metrics["words"] > MAX_BROADCAST_WORDS:
        return first_per_key(df, key, order_by)
    unique_rows, duplicate_candidates = (
        hashed.join(broadcast(duplicate_hashes), "_hash", how).drop("_hash")
        for how in ("anti", "semi")
    )
    return unique_rows.union(first_per_key(duplicate_candidates, key, order_by))


def _deduplicate_by_key(
    df: DataFrame, key: str, order_by: Column | str, agg_func: Callable[..., Column]
) -> DataFrame:
    """Keep one row per key. Aggregating each column separately, not as a struct, lets Spark prune unused columns."""
    aggregates = [
        agg_func(name, order_by).alias(name) for name in df.columns if name != key
    ]
    return df.groupBy(key).agg(*aggregates).select(df.columns)


def top_n(
    df: DataFrame, order_by: SortOrder, limit: int, output_col: str = "position"
) -> DataFrame:
    """Return the first ``limit`` rows, numbered from 1. The limit is applied before the unpartitioned window."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    df: DataFrame,
    group_by: str | list[str],
    order_by: SortOrder,
    limit: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1.

    Spark also applies the row number filter before the shuffle, so each task sends at most ``limit`` rows per
    group, regardless of group size. Spark skips this optimisation for high limits, so in that case the rows are
    salted into hash buckets and only the top rows of each bucket reach the final ranking.
    """

    def limit_per_group(frame: DataFrame, *keys: Column | str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return frame.withColumn(output_col, row_number).filter(col(output_col) <= limit)

    keys = [group_by] if isinstance(group_by, str) else group_by
    if limit > PREFILTER_ROW_THRESHOLD:
        df = limit_per_group(
            df, *keys, pmod(xxhash64(*df.columns), lit(PREFILTER_BUCKETS))
        )
    return limit_per_group(df, *keys)


def with_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str = "position", after: int = 0
) -> DataFrame:
    """Number all rows ``after + 1``, ``after + 2``, ... in parallel. ``order_by`` must have no ties.

    The rows are range-partitioned and numbered within each partition. That result is materialized because
    recomputing it could produce different partition boundaries. Each partition's offset is then derived from
    the per-partition row counts.
    """
    partitioned = materialize(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _id",
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_id"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = after + 1 - first_id
        after += row_count
    row_number = expr(
        f"_id + from_json('{json.dumps(offsets)}', 'array<bigint>')[_range]"
    )
    return partitioned.withColumn(output_col, row_number).drop("_range", "_id")


def with_row_number_by_bitmap(
    df: DataFrame, key: str, output_col: str = "position"
) -> DataFrame:
    """Like :func:`with_row_number` on an integer key, for input that is cheaper to scan twice than to shuffle.

    Each key sets a bit in a bitmap, and a row's number is the count of set bits up to and including its own. Falls
    back to sorting if there are duplicate or null keys, or if the bitmap is too large to broadcast.
    """
    word_index = expr(f"shiftright(bigint({key}), 6) AS _word")
    bit_mask = f"shiftleft(1L, int(bigint({key}) & 63))"
    bitmap = df.groupBy(word_index).agg(
        expr(f"bit_or({bit_mask}) AS _bits"), expr("count(*) AS size")
    )
    bitmap, metrics = materialize_with_metrics(
        bitmap, words=count("*"), distinct=expr("every(bit_count(_bits) <=> size)")
    )
    if not metrics["distinct"] or metrics["words"] > MAX_BROADCAST_WORDS:
        return with_row_number(df, [key], output_col)
    paged_bitmap = bitmap.withColumn("page", shiftright("_word", 12))
    page_sizes = paged_bitmap.groupBy("page").agg(F.sum("size").alias("size"))
    page_offsets = page_sizes.selectExpr(
        "page", "sum(size) OVER (ORDER BY page) - size AS start"
    )
    word_offset_expr = (
        "start + sum(size) OVER (PARTITION BY page ORDER BY _word) - size AS _before"
    )
    word_offsets = paged_bitmap.join(broadcast(page_offsets), "page").selectExpr(
        "_word", "_bits", word_offset_expr
    )
    row_number = expr(
        f"_before + bit_count(_bits & ~shiftleft(-1L, int(bigint({key}) & 63))) + 1"
    )
    return (
        df.select("*", word_index)
        .join(broadcast(word_offsets), "_word")
        .select(*df.columns, row_number.alias(output_col))
    )


def with_group_row_number(
    df: DataFrame, group_by: str, order_by: SortOrder, output_col: str, size_col: str
) -> DataFrame:
    """Number the rows of each non-null group from 1 and add the group's size. Large groups span multiple tasks."""
    numbered = with_row_number(df, [group_by, *order_by], output_col)
    group_stats = numbered.groupBy(group_by).agg(
        F.min(output_col).alias("_first"), count("*").alias(size_col)
    )
    return (
        numbered.join(materialize(group_stats), group_by)
        .withColumn(output_col, expr(f"{output_col} - _first + 1"))
        .drop("_first")
    )
