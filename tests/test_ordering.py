"""Test row numbering, per-key deduplication, top-N selection and connected components."""

import random

import pytest
from pyspark.sql.functions import desc

from marketloop.operators.components import find_component_roots
from marketloop.operators.ordering import (
    first_per_key,
    last_per_key,
    with_row_number_by_bitmap,
    with_row_number,
    with_group_row_number,
    top_n_per_group,
)
from marketloop.sources.datasets import create_local_df
from tests.support import column, rows


@pytest.fixture
def many_tasks(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_row_numbers_are_contiguous_across_partitions_in_code_point_order(
    spark, many_tasks
):
    rng = random.Random(1)
    records = [
        (key, rng.choice(["hot", "hot", "hot", "Z", "a", "é", "\uffee", "😀", ""]))
        for key in range(3000)
    ]
    df = create_local_df(spark, records, "key int, text string")
    numbered_df = with_row_number(df, ["text", desc("key")], after=100)
    assert column(numbered_df, "position") == list(range(101, 3101))
    assert column(numbered_df, "key", "position") == [
        key for key, _ in sorted(records, key=lambda r: (r[1], -r[0]))
    ]


def test_row_number_handles_empty_input(spark):
    assert rows(with_row_number(spark.range(0), ["id"])) == []


def test_group_row_number_spans_partitions(spark, many_tasks):
    df = spark.range(1000).selectExpr("id", "if(id % 10 = 0, 'small', 'large') AS kind")
    numbered_df = with_group_row_number(df, "kind", ["id"], "place", "size")
    expected = [
        (n, n // 10 + 1, 100) if n % 10 == 0 else (n, n - n // 10, 900)
        for n in range(1000)
    ]
    assert rows(numbered_df, "id", "place", "size") == expected


def test_first_and_last_per_key_return_entire_rows_including_nulls(spark):
    records = [
        ("a", 1, None, "x"),
        ("a", 2, "y", "y"),
        ("a", 3, "z", None),
        (None, 4, "n", "n"),
    ]
    df = create_local_df(
        spark, records, "key string, seq int, one string, two string"
    ).repartition(3)
    assert rows(first_per_key(df, "key", "seq")) == [records[3], records[0]]
    assert rows(last_per_key(df, "key", "seq")) == [records[3], records[2]]


def test_top_n_per_group(spark):
    df = spark.range(10).selectExpr("id", "id < 9 AS low")
    assert rows(top_n_per_group(df, "low", [desc("id")], 2), "id", "position") == [
        (7, 2),
        (8, 1),
        (9, 1),
    ]


@pytest.mark.parametrize(
    "limit, guard", [(1000, "1000, Partial"), (1001, "pmod(xxhash64")]
)
def test_top_n_prunes_skewed_groups_before_final_shuffle_for_any_limit(
    spark, limit, guard
):
    df = spark.range(0, 9000, 1, 4).selectExpr("id", "id < 8999 AS low")
    top_n_df = top_n_per_group(df, "low", [desc("id")], limit)
    assert rows(top_n_df, "id", "position") == [
        *((n, 8999 - n) for n in range(8999 - limit, 8999)),
        (8999, 1),
    ]
    assert guard in top_n_df._jdf.queryExecution().executedPlan().toString()


def reference_component_roots(edges):
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return sorted((node, root) for node, root in roots.items() if node != root)


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    shuffled_nodes = rng.sample(range(1000, 1200), 200)
    edges = [(n, n + 1) for n in range(150)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(2999, n) for n in range(2000, 2100)] + [(5000, 5000), (1, 0)]
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(250)
    ]
    assert rows(
        find_component_roots(create_local_df(spark, edges, "a int, b int"))
    ) == reference_component_roots(edges)


@pytest.mark.parametrize(
    "more", [[], [5], [None]], ids=["distinct", "repeated", "null"]
)
def test_bitmap_row_numbers_match_sort_order(spark, more):
    keys = [
        *range(-130, 130),
        *random.Random(1).sample(range(200, 10**6), 500),
        -(2**63),
        2**63 - 1,
        *more,
    ]
    numbered_df = with_row_number_by_bitmap(
        create_local_df(spark, zip(keys), "key long").repartition(3), "key"
    )
    sorted_keys = sorted(keys, key=lambda key: (key is not None, key))
    assert rows(numbered_df, "position", "key") == list(enumerate(sorted_keys, 1))
