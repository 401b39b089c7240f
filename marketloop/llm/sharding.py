"""Size-balanced sharding by Karmarkar-Karp differencing, with identical texts kept in the same shard.

Groups of identical texts are hashed into buckets of a few thousand, and each bucket is partitioned by its own task.
Groups too heavy to balance within one bucket are assigned first, recursively. Every bucket then starts from its
share of the heavy groups' loads, so that the buckets collectively offset them.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from marketloop.llm.steps import materialize_with_metrics, salted_join, stored
from marketloop.llm.wide_joins import size_aware_salted_join
from marketloop.operators.ordering import with_group_row_number

GROUPS_PER_BUCKET = 4096

# A group is heavy if it exceeds this multiple of the mean size, so each recursion cuts the group count by this factor.
HEAVY_GROUP_FACTOR = 64


def assign_shards(
    docs: DataFrame, shards: int, *, lot_groups: int = GROUPS_PER_BUCKET
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for each row.

    The size is the text's UTF-8 byte length plus one for a separator. Slots are numbered from 0 within each shard,
    in id order. Null texts have size 1 and a null checksum, and are grouped separately from empty texts. Every row
    gets its own slot, even if its id is duplicated or null. Groups are never split, so an oversized group produces
    an oversized shard. Other columns are ignored, and empty input gives empty output. Each text is read once,
    whatever its length. Only sizes and digests are shuffled, and salting spreads frequent texts across tasks.
    """
    checksum = crc32(col("text").cast("binary")).alias("text_crc32")
    doc_stats = stored(docs.select("doc_id", checksum, *_size_and_digest(docs)))
    assignments = _compute_group_shards(doc_stats, shards, lot_groups).drop("bytes")
    sharded = stored(
        salted_join(doc_stats, assignments, "digest", xxhash64("doc_id")).drop("digest")
    )
    numbered = with_group_row_number(
        sharded, "shard", ["doc_id", "text_crc32"], "place", "places"
    )
    return numbered.selectExpr(
        "doc_id", "size", "text_crc32", "shard", "place - 1 AS slot"
    )


def write_shards(docs: DataFrame, folder: str, shards: int) -> None:
    """Write all columns to ``shard=N`` partitions in a new folder, using the :func:`assign_shards` assignment.

    Each shard is sorted by id and spans as many Parquet files as its size requires. An existing ``shard`` column
    is replaced. The join is salted to avoid skew from frequent texts.
    """
    size, digest = _size_and_digest(docs)
    assignments = _compute_group_shards(
        docs.select(size, digest), shards, GROUPS_PER_BUCKET
    )
    packed = docs.drop("shard").select(struct("*").alias("row"), digest)
    sharded = size_aware_salted_join(
        packed, assignments, "digest", xxhash64("row.doc_id")
    ).select("row.*", "shard")
    sorted_df = sharded.repartitionByRange("shard", "doc_id").sortWithinPartitions(
        "shard", "doc_id"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)


def partition_by_differencing(
    weights: Sequence[float], loads: Sequence[float]
) -> list[int]:
    """Return the partition index for each weight, given each partition's initial load in ``loads``.

    Each weight starts as its own partial solution, and the loads form one more. The two with the largest spread
    between their heaviest and lightest subsets are merged, pairing heaviest with lightest, until one remains
    (Karmarkar and Karp, 1982). Each subset is represented by its highest item index. The partitions take the
    highest indices, so they end up as the roots.
    """
    num_items = len(weights)
    empty_subsets = [(0, -1)] * (len(loads) - 1)
    partials = [[(weight, item), *empty_subsets] for item, weight in enumerate(weights)]
    partials.append(
        sorted(
            ((load, num_items + part) for part, load in enumerate(loads)), reverse=True
        )
    )
    heap = [(subsets[-1][0] - subsets[0][0], subsets) for subsets in partials]
    heapq.heapify(heap)
    parents = list(range(num_items + len(loads)))
    while len(heap) > 1:
        (_, first), (_, second) = heapq.heappop(heap), heapq.heappop(heap)
        subsets = []
        for (weight, item), (other_weight, other_item) in zip(first, reversed(second)):
            if min(item, other_item) >= 0:
                parents[min(item, other_item)] = max(item, other_item)
            subsets.append((weight + other_weight, max(item, other_item)))
        subsets.sort(reverse=True)
        heapq.heappush(heap, (subsets[-1][0] - subsets[0][0], subsets))
    for item in reversed(range(num_items)):
        parents[item] = parents[parents[item]]
    return [root - num_items for root in parents[:num_items]]


def _size_and_digest(docs: DataFrame) -> tuple[Column, Column]:
    size = coalesce(octet_length(docs["text"]), lit(0)).cast("long") + 1
    return size.alias("size"), coalesce(unhex(sha2(docs["text"], 256)), lit(b"")).alias(
        "digest"
    )


def _compute_group_shards(
    doc_stats: DataFrame, shards: int, lot_groups: int
) -> DataFrame:
    if shards < 1:
        raise ValueError("At least one shard is needed")
    return _assign_groups_to_shards(
        doc_stats.groupBy("digest").agg(F.sum("size").alias("bytes")),
        shards,
        lot_groups,
    )


def _assign_groups_to_shards(
    groups: DataFrame, shards: int, lot_groups: int
) -> DataFrame:
    """Return each group's ``digest`` and ``bytes`` with its assigned ``shard``."""
    groups, metrics = materialize_with_metrics(
        groups, total=F.sum("bytes"), largest=F.max("bytes")
    )
    num_buckets = max(1, -(-metrics["rows"] // lot_groups))
    total_bytes = metrics["total"] or 0
    if num_buckets == 1 or metrics["largest"] <= (
        heavy_cutoff := HEAVY_GROUP_FACTOR * total_bytes // metrics["rows"]
    ):
        return _partition_buckets(groups, num_buckets, [0.0] * shards)
    heavy_df = _assign_groups_to_shards(
        groups.filter(col("bytes") > heavy_cutoff), shards, lot_groups
    )
    loads = dict(heavy_df.groupBy("shard").sum("bytes").collect())
    load_per_byte = [
        loads.get(shard, 0) / (total_bytes - sum(loads.values()))
        for shard in range(shards)
    ]
    return heavy_df.union(
        _partition_buckets(
            groups.filter(col("bytes") <= heavy_cutoff), num_buckets, load_per_byte
        )
    )


def _partition_buckets(
    groups: DataFrame, num_buckets: int, load_per_byte: list[float]
) -> DataFrame:
    """Partition each bucket into shards, rotating the shard order so that remainders do not accumulate in one shard."""
    shards = len(load_per_byte)

    def partition_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("digest")
        order = [
            (bucket["lot"][0].as_py() + offset) % shards for offset in range(shards)
        ]
        weights = bucket["bytes"].to_pylist()
        total_bytes = sum(weights)
        parts = partition_by_differencing(
            weights, [total_bytes * load_per_byte[shard] for shard in order]
        )
        return bucket.drop_columns("lot").append_column(
            "shard", pa.array([order[part] for part in parts], pa.int32())
        )

    bucketed = groups.withColumn("lot", pmod(xxhash64("digest"), lit(num_buckets)))
    return stored(
        bucketed.groupBy("lot").applyInArrow(
            partition_bucket, "digest binary, bytes long, shard int"
        )
    )
