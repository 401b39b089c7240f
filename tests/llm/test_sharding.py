"""Tests for Karmarkar-Karp differencing, shard balancing and slot numbering."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from marketloop.llm import wide_joins
from marketloop.llm.sharding import (
    assign_shards,
    partition_by_differencing,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import rows


def sums(weights, loads):
    return sorted(
        np.bincount(partition_by_differencing(weights, loads), weights, len(loads))
        + loads
    )


@pytest.mark.parametrize(
    "weights, loads, expected",
    [
        ([8, 7, 6, 5, 4], [0, 0], [14, 16]),
        ([8, 7, 6, 5, 4], [0, 0, 0], [8, 11, 11]),
        ([5, 5, 5, 5], [10, 0, 0], [10, 10, 10]),
        ([3], [0, 9], [3, 9]),
        ([1, 2], [0], [3]),
    ],
)
def test_differencing_matches_hand_computed_loads(weights, loads, expected):
    assert sums(weights, loads) == expected


def naive_sums(weights, num_partitions):
    partial_sums = [[weight] + [0] * (num_partitions - 1) for weight in weights]
    while len(partial_sums) > 1:
        *partial_sums, second, first = sorted(partial_sums, key=np.ptp)
        partial_sums.append(np.add(sorted(first), sorted(second, reverse=True)))
    return sorted(partial_sums[0])


@pytest.mark.parametrize("parts", [2, 3, 4])
def test_differencing_matches_naive_implementation_and_is_near_optimal(parts):
    rng = random.Random(parts)
    for _ in range(20):
        weights = [rng.randint(1, 10**9) for _ in range(rng.randint(1, 6))]
        optimum = min(
            np.bincount(choice, weights).max()
            for choice in product(range(parts), repeat=len(weights))
        )
        assert (
            optimum
            <= sums(weights, [0] * parts)[-1]
            <= (4 / 3 - 1 / (3 * parts)) * optimum
        )
        many_weights = [rng.randint(1, 10**12) for _ in range(40)]
        assert sums(many_weights, [0] * parts) == naive_sums(many_weights, parts)


def test_differencing_balances_better_than_greedy_assignment():
    rng = random.Random(1)
    differencing_spread = 0
    greedy_spread = 0
    for _ in range(20):
        weights = [rng.randint(1, 10**6) for _ in range(400)]
        loads = [0] * 8
        differencing_spread += np.ptp(sums(weights, loads))
        for weight in sorted(weights, reverse=True):
            loads[loads.index(min(loads))] += weight
        greedy_spread += np.ptp(loads)
    assert 10 * differencing_spread < greedy_spread


@pytest.mark.parametrize(
    "copies, level_shards", [(150, 8), (900, 7)], ids=["heavy group", "oversized group"]
)
def test_batched_assignment_balances_shards_despite_large_duplicate_group(
    spark, copies, level_shards
):
    rng = random.Random(2)
    texts = [f"{i}é" + "x" * rng.randint(0, 200) for i in range(1800)]
    texts += ["y" * 100] * copies + 2 * EDGE_CASE_TEXTS
    assignments = rows(assign_shards(documents(spark, texts), 8, lot_groups=400))
    for (_, size, checksum, _, _), text in zip(assignments, texts, strict=True):
        assert (size, checksum) == (
            (1, None)
            if text is None
            else (len(text.encode()) + 1, zlib.crc32(text.encode()))
        )

    loads = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for doc_id, size, _, shard, slot in assignments:
        loads[shard] += size
        slots_by_shard[shard].append(slot)
        shards_by_text[texts[doc_id]].add(shard)
    assert sorted(loads) == list(range(8))
    assert np.ptp(sorted(loads.values())[:level_shards]) <= 25
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def test_oversized_text_gets_dedicated_shard(spark):
    actual = rows(
        assign_shards(documents(spark, ["é" * 4_000_000, *map(str, range(30))]), 3),
        "size",
        "shard",
    )
    assert (
        actual[-1][0] == 8_000_001
        and [shard for _, shard in actual].count(actual[-1][1]) == 1
    )


def test_rows_with_duplicate_or_null_ids_get_distinct_slots(spark):
    actual = rows(
        assign_shards(documents(spark, ["a", "a", "a"], [1, 1, None]), 3),
        "doc_id",
        "slot",
    )
    assert actual == [(None, 0), (1, 1), (1, 2)]


@pytest.mark.parametrize(
    "bytes_per_salt",
    [wide_joins.BYTES_PER_SALT, 5],
    ids=["light groups", "heavy groups"],
)
def test_written_shards_match_assignments(spark, tmp_path, monkeypatch, bytes_per_salt):
    monkeypatch.setattr(wide_joins, "BYTES_PER_SALT", bytes_per_salt)
    docs = documents(spark, 2 * EDGE_CASE_TEXTS)
    write_shards(docs, str(tmp_path / "shards"), 3)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert rows(written_df.drop("shard")) == rows(docs.drop("shard"))
    assert rows(written_df, "doc_id", "shard") == rows(
        assign_shards(docs, 3), "doc_id", "shard"
    )
