"""Aggregate per-block counts of 64-bit fingerprints and return the corpus-wide totals to every block.

A request holds one sender's sorted fingerprints for one shard (a fingerprint range), with their counts. The task that
owns the shard sums the counts and responds to each request with the totals, in the same order.

The numbers of blocks and shards both grow with the corpus, so an all-to-all exchange would produce ever more and ever
smaller messages. Each sender therefore has a bounded fan-out. When a shard is too large for one task, it is spread
over several relays: each merges its requests into one list and repartitions that into finer shards, like a sender.
Responses follow the same route back. The message count thus grows linearly with the corpus, not quadratically.
"""

from __future__ import annotations

from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from marketloop.llm.arrays import (
    compress_integers,
    decompressed,
    lengths_to_offsets,
    find_run_boundaries,
)
from marketloop.llm.steps import materialize_with_metrics, stored

REQUEST_SCHEMA = "block long, shard long, gaps binary, counts binary"
RESPONSE_SCHEMA = "block long, shard long, counts binary, occurrences long, kinds long"


def plan_routing(num_shards: int, max_fan_out: int) -> tuple[int, int]:
    """Return the fewest hops needed to reach ``num_shards`` shards, and the smallest fan-out for that many hops."""
    hops = next(hops for hops in count(1) if max_fan_out**hops >= num_shards)
    return hops, next(fan_out for fan_out in count(1) if fan_out**hops >= num_shards)


def build_count_requests(
    block: int, fingerprints: np.ndarray, counts: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    """Build one request per non-empty shard, holding its sorted, delta-encoded fingerprints and their counts."""
    shard_ids = ((fingerprints >> np.uint64(32)).view(np.int64) * num_shards) >> 32
    spans = [slice(*bounds) for bounds in pairwise(find_run_boundaries(shard_ids))]
    return pa.record_batch(
        {
            "block": [block] * len(spans),
            "shard": [shard_ids[span.start] for span in spans],
            "gaps": [
                compress_integers(np.diff(fingerprints[span], prepend=np.uint64(0)))
                for span in spans
            ],
            "counts": [compress_integers(counts[span]) for span in spans],
        }
    )


def exchange_counts(
    requests: DataFrame, hops: int, fan_out: int, hop: int = 1
) -> tuple[DataFrame, dict[str, int]]:
    """Return the materialised responses, and the total (``occurrences``) and distinct (``kinds``) fingerprint counts.

    ``requests`` must come from :func:`build_count_requests` with ``fan_out`` shards.
    """

    def shuffle_by(df: DataFrame, *keys: str) -> GroupedData:
        return df.repartition(fan_out**hops, *keys).groupBy(*keys)

    def forward_requests(received: pa.Table) -> pa.Table:
        merged = _MergedRequests(received)
        return pa.table(
            build_count_requests(
                received["relay"][0].as_py(),
                merged.prints,
                merged.counts,
                fan_out ** (hop + 1),
            )
        )

    if hop == hops:
        responses = shuffle_by(requests, "shard").applyInArrow(
            _build_responses, RESPONSE_SCHEMA
        )
        return materialize_with_metrics(
            responses, occurrences=F.sum("occurrences"), kinds=F.sum("kinds")
        )
    relayed = stored(
        requests.withColumn(
            "relay", pmod(xxhash64("block"), lit(fan_out ** (hops - hop)))
        )
    )
    next_hop_requests = shuffle_by(relayed, "shard", "relay").applyInArrow(
        forward_requests, REQUEST_SCHEMA
    )
    responses, totals = exchange_counts(next_hop_requests, hops, fan_out, hop + 1)
    relay_responses = responses.selectExpr(
        f"shard DIV {fan_out} AS coarser", "block AS relay", "shard", "counts"
    )
    cogrouped = shuffle_by(relayed, "shard", "relay").cogroup(
        shuffle_by(relay_responses, "coarser", "relay")
    )
    return stored(cogrouped.applyInArrow(_relay_responses, RESPONSE_SCHEMA)), totals


def decode_totals(answers: pa.Table) -> np.ndarray:
    """Decode one sender's responses into an array of totals, in fingerprint order."""
    return np.concatenate(
        list(map(decompressed, answers.sort_by("shard")["counts"].to_pylist()))
    ).view(np.int64)


class _MergedRequests:
    """The distinct fingerprints (``prints``) of a group of requests, with their summed ``counts``."""

    def __init__(self, requests: pa.Table):
        fingerprints = [
            np.cumsum(decompressed(deltas)) for deltas in requests["gaps"].to_pylist()
        ]
        self.prints, self._kinds = np.unique(
            np.concatenate(fingerprints), return_inverse=True
        )
        counts = np.concatenate(list(map(decompressed, requests["counts"].to_pylist())))
        self.counts = np.bincount(self._kinds, counts).astype(np.int64)
        self._requests = requests
        self._offsets = lengths_to_offsets(list(map(len, fingerprints)))

    def answers(self, totals: np.ndarray) -> pa.Table:
        """Build one response per request from ``totals``. Only the first carries their sum and non-zero count."""
        is_first = np.arange(len(self._requests)) == 0
        return pa.table(
            {
                "block": self._requests["block"],
                "shard": self._requests["shard"],
                "counts": [
                    compress_integers(totals[self._kinds[start:stop]])
                    for start, stop in pairwise(self._offsets)
                ],
                "occurrences": is_first * totals.sum(),
                "kinds": is_first * np.count_nonzero(totals),
            }
        )


def _build_responses(requests: pa.Table) -> pa.Table:
    merged = _MergedRequests(requests)
    return merged.answers(merged.counts)


def _relay_responses(requests: pa.Table, answers: pa.Table) -> pa.Table:
    return _MergedRequests(requests).answers(decode_totals(answers))
