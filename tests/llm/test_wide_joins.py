"""Test wide-row joins against plain left joins and check how their output is partitioned."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id, xxhash64

from marketloop.llm import steps, wide_joins
from marketloop.llm.wide_joins import size_aware_salted_join, sparse_join
from tests.support import column, rows


@pytest.fixture(autouse=True)
def unaided(configure, monkeypatch):
    """Disable broadcast joins and adaptive query execution, so Spark does not split skewed partitions itself."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    monkeypatch.setattr(steps, "BROADCAST_IDS", 0)


@pytest.mark.parametrize(
    "sheets, most_moved",
    [(wide_joins.MAX_SHEETS, 2500), (1, 12_000)],
    ids=["roomy", "crowded"],
)
def test_sparse_join_matches_left_join_and_shuffles_few_unmatched_rows(
    spark, monkeypatch, sheets, most_moved
):
    monkeypatch.setattr(wide_joins, "MAX_SHEETS", sheets)
    wide_df = spark.range(0, 20_010, 1, 1).selectExpr(
        "nullif(id % 20000, 7) AS key", "id AS place", "'text' AS row"
    )
    lookup_df = spark.range(0, 20_000, 10).selectExpr("id AS key", "-id AS sheet")
    joined_df = sparse_join(wide_df, lookup_df, ["key"])
    assert rows(joined_df) == rows(wide_df.join(lookup_df, "key", "left"))

    unshuffled_df = joined_df.filter(
        spark_partition_id() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    assert 2000 < 20_010 - len(rows(unshuffled_df)) < most_moved


def test_salted_join_spreads_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(wide_joins, "BYTES_PER_SALT", 100)
    wide_df = spark.range(6000).selectExpr(
        "if(id % 3 = 0, 0, nullif(id, 1)) AS key", "id"
    )
    lookup_df = (
        wide_df.filter("id < 5000")
        .groupBy("key")
        .agg(expr("sum(id % 11) AS bytes"), F.min("id").alias("first"))
    )
    joined_df = size_aware_salted_join(wide_df, lookup_df, "key", xxhash64("id"))
    assert rows(joined_df) == rows(wide_df.join(lookup_df.drop("bytes"), "key", "left"))
    assert max(column(joined_df.groupBy(spark_partition_id()).count(), "count")) < 1100


def test_empty_lookup_preserves_all_rows(spark):
    wide_df = spark.range(2)
    lookup_df = spark.range(0).selectExpr("id", "id AS bytes")
    assert rows(sparse_join(wide_df, lookup_df, ["id"])) == [(0, None), (1, None)]
    assert rows(size_aware_salted_join(wide_df, lookup_df, "id", col("id"))) == [
        (0,),
        (1,),
    ]
