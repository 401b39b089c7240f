"""Tests for deduplicating rows by key."""

import re

import pytest
from pyspark.sql.functions import col

from marketloop.llm import steps
from marketloop.sources.datasets import create_local_df
from tests.llm.corpus import documents
from tests.support import rows


@pytest.mark.parametrize(
    "limit", [steps.BROADCAST_IDS, 0], ids=["few repeats", "many repeats"]
)
def test_keeps_max_row_per_key_and_preserves_columns(spark, monkeypatch, limit):
    monkeypatch.setattr(steps, "BROADCAST_IDS", limit)
    docs = documents(
        spark,
        ["a", "b", None, "c", "d", "d", None, None],
        [1, 1, 1, 2, None, None, 3, 3],
    )
    docs = docs.selectExpr("map('k', 1) AS id", "*")
    deduplicated_df = steps.deduplicate_by_key(docs, "doc_id", col("text"))
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df, "doc_id", "text") == [
        (None, "d"),
        (None, "d"),
        (1, "b"),
        (2, "c"),
        (3, None),
    ]


def test_tie_breaking_is_independent_of_input_order(spark):
    tied_rows = [(1, "same", source) for source in "abcde"]
    schema = "doc_id long, text string, source string"
    input_dfs = [
        create_local_df(spark, data, schema).coalesce(1)
        for data in (tied_rows, tied_rows[::-1])
    ]
    forward_result, reverse_result = (
        rows(steps.deduplicate_by_key(df, "doc_id", col("text"))) for df in input_dfs
    )
    assert forward_result == reverse_result and len(forward_result) == 1


def test_single_duplicate_key_does_not_shuffle_other_rows(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = spark.range(0, 100, 1, 4).selectExpr(
        "id % 99 AS doc_id", "string(id) AS text"
    )
    plan = (
        steps.deduplicate_by_key(docs, "doc_id", col("text"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert re.findall("LeftAnti|hashpartitioning|LeftSemi", plan) == [
        "LeftAnti",
        "hashpartitioning",
        "LeftSemi",
    ]
