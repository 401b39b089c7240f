"""Tests for set similarity on skewed input, where one set appears in most pairs."""

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from marketloop.llm import set_overlap
from marketloop.sources.datasets import create_local_df
from tests.support import column, rows

PAIRS = (
    [(node, 0) for node in range(1, 200)]
    + [(199, other) for other in range(1, 100)]
    + [(8, 7), (9, 7)]
)
SETS = {node: random.Random(node).sample(range(20), 17) for node in range(200)}


@pytest.fixture
def tables(spark, monkeypatch):
    monkeypatch.setattr(set_overlap, "PAIRS_PER_SALT", 5)
    pairs = create_local_df(spark, PAIRS, "node long, other long")
    return pairs, create_local_df(spark, SETS.items(), "node long, items array<long>")


def test_salted_pairs_are_each_compared_once(tables):
    def is_similar(left, right):
        return 100 * len({*SETS[left]} & {*SETS[right]}) >= 80 * len(
            {*SETS[left], *SETS[right]}
        )

    expected = sorted(pair for pair in PAIRS if is_similar(*pair))
    assert 0 < len(expected) < len(PAIRS)
    assert rows(set_overlap.similar_pairs(*tables, 80)) == expected


def test_salting_spreads_hot_key_across_partitions(tables, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    pairs, sets = tables
    joined = set_overlap.join_set_items(
        pairs,
        "other",
        sets.toDF("other", "items"),
        set_overlap.compute_salt_counts(pairs),
    )
    hot_key_df = joined.select("other", spark_partition_id().alias("task")).filter(
        "other = 0"
    )
    partition_sizes = column(hot_key_df.groupBy("task").count(), "count")
    assert sum(partition_sizes) == 199 and max(partition_sizes) < 70
