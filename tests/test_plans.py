"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest

from marketloop.operators import probes
from marketloop.operators.block_search import search_blocks
from marketloop.operators.joins import lookup_join
from marketloop.operators.ordering import first_per_key, top_n_per_group
from marketloop.operators.postings import SearchIndex, term_counts
from marketloop.operators.retrieval import compute_term_weights
from marketloop.plans.indexing import StoredIndex, bucket_documents, get_corpus_table
from marketloop.queries import registry
from marketloop.session import enable_skew_handling
from marketloop.sources.scratch import materialize
from marketloop.sources.store import filter_by_batch_keys
from tests import records

# Queries that build a single lazy plan, so the physical plan shows all of their work.
SINGLE_PLAN_QUERIES = (
    "load_orders",
    "orphan_rows",
    "order_revenue",
    "sales_summary",
    "monthly_sales",
    "monthly_sales_by_region",
    "top_sellers",
    "approx_seller_reach",
    "seller_scorecard",
    "delivery_percentiles",
    "payment_trend",
    "payment_reconciliation",
    "product_documents",
    "review_documents",
    "agent_usage_daily",
    "cited_documents",
    "classify_opportunities",
    "classify_texts",
    "keyword_hits",
    "competitor_mentions",
    "account_briefing",
)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def nothing_is_small(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


@pytest.mark.parametrize("name", SINGLE_PLAN_QUERIES)
def test_plan_has_no_broadcast_cross_join_single_partition_or_python_udf(
    spark, data_dir, nothing_is_small, name
):
    plan = get_physical_plan(
        registry.discover_queries()[name](spark, data_dir("sf0.001"))
    )
    assert not re.findall("Broadcast|CartesianProduct|SinglePartition|EvalPython", plan)


def test_sales_summary_prunes_columns_pushes_filters_and_shuffles_three_times(
    spark, data_dir, nothing_is_small
):
    plan = get_physical_plan(
        registry.discover_queries()["sales_summary"](spark, data_dir("sf0.001"))
    )
    assert plan.count("Exchange") == 3
    assert "order_delivered_customer_date" not in plan
    assert plan.count("Not(EqualTo(order_id,))") == 2


def test_classification_and_term_counts_do_not_shuffle(spark, data_dir):
    assert "Exchange" not in get_physical_plan(
        registry.discover_queries()["classify_texts"](spark, data_dir("sf0.001"))
    )
    documents_df = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    plan = get_physical_plan(
        term_counts(
            documents_df.selectExpr(
                "doc_id AS id", "source AS title", "text AS content"
            )
        )
    )
    assert "Exchange" not in plan and plan.count("regexp_extract_all") == 1


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    plan = get_physical_plan(
        top_n_per_group(
            spark.range(100).selectExpr("id", "id % 2 AS odd"), "odd", ["id"], 10
        )
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_lookup_join_splits_skewed_key_against_aggregated_table(
    spark, nothing_is_small, configure
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    facts_df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    lookup_df = first_per_key(
        spark.range(60_000).selectExpr("id DIV 2 AS key", "id AS line_no"),
        "key",
        "line_no",
    )
    plain_join_df = facts_df.join(lookup_df, "key")
    skew_join_df = lookup_join(facts_df, lookup_df, "key")
    assert sorted(plain_join_df.collect()) == sorted(skew_join_df.collect())
    assert "skew=true" not in get_physical_plan(
        plain_join_df
    ) and "skew=true" in get_physical_plan(skew_join_df)


def test_small_term_filter_is_pushed_down_to_stored_index_scan(
    spark, store, nothing_is_small
):
    index = StoredIndex(store).rebuild(
        records.documents(spark, {"a": "red lamp", "b": "blue rug"})
    )
    query_terms_df = probes.lookup_query_terms(
        index, records.questions(spark, "lamp or rug?")
    )
    assert re.search(
        r"PushedFilters: .*In\(term, \[lamp,rug\]\)",
        get_physical_plan(probes.lookup_query_postings(index, query_terms_df)),
    )


def test_small_key_filter_is_pushed_down_to_large_sorted_table_scan(
    spark, store, nothing_is_small
):
    corpus = get_corpus_table(store)
    corpus.upsert(
        records.documents(spark, {"c": "sofa", "a": "lamp", "b": "rug"}).coalesce(1)
    )
    filtered_df = filter_by_batch_keys(
        corpus.read(), 10**9, spark.sql("VALUES 'b', 'b' AS hits(id)"), "id"
    )
    assert [row.id for row in corpus.read().collect()] == ["a", "b", "c"]
    assert (
        re.search(r"PushedFilters: .*EqualTo\(id,b\)", get_physical_plan(filtered_df))
        and filtered_df.count() == 1
    )


def test_search_context_prunes_partitions_to_hit_buckets(
    spark, data_dir, nothing_is_small
):
    plan = get_physical_plan(
        registry.discover_queries()["search_context"](spark, data_dir("sf0.001"))
    )
    assert re.search(r"corpus_buckets.*PartitionFilters: \[bucket#\d+ IN", plan)


@pytest.mark.parametrize("size", [2_000, 20_000])
def test_bucketed_lookup_scan_size_is_independent_of_corpus_size(spark, store, size):
    corpus = bucket_documents(
        store,
        spark.range(size).selectExpr("id", "id * 2 AS content"),
        rows_per_bucket=100,
    )
    hits_df = spark.sql("VALUES 7, 7, 1500, -1 AS hits(id)")
    assert corpus.count == size // 100 and corpus.holding(hits_df).count() < 400
    assert sorted(hits_df.join(corpus.holding(hits_df), "id").collect()) == [
        (7, 14),
        (7, 14),
        (1500, 3000),
    ]
    assert corpus.holding(hits_df.limit(0)).count() == 0


def test_common_term_postings_are_joined_once_across_questions(spark):
    index = SearchIndex.of(
        records.documents(spark, {str(n): f"the item rare{n}" for n in range(500)})
    )
    query_terms_df = probes.lookup_query_terms(
        index, records.questions(spark, *(f"the item rare{n}" for n in range(500)))
    )
    unpruned_probes = probes.QueryProbes.of(query_terms_df)
    assert (
        unpruned_probes.meet(
            probes.lookup_query_postings(index, query_terms_df)
        ).count()
        == unpruned_probes.postings_met
        == index.postings.count()
    )


def test_any_number_of_common_terms_can_be_pruned(spark):
    common_terms = " ".join(f"common{n}" for n in range(64))
    index = SearchIndex.of(
        records.documents(spark, {str(n): f"{common_terms} rare{n}" for n in range(50)})
    )
    query_terms_df = probes.lookup_query_terms(
        index, records.questions(spark, *(f"{common_terms} rare{n}" for n in range(50)))
    )
    assert (
        search_blocks(
            compute_term_weights(index, query_terms_df), query_terms_df, 1
        ).postings_met
        == 50
    )
    assert (
        probes.QueryProbes.of(
            query_terms_df.selectExpr("*", "df > 1 AS dispensable")
        ).postings_met
        == 50
    )


def test_stored_index_does_not_recompute_vocabulary(spark, store):
    stored_index = StoredIndex(store)
    stored_index.rebuild(records.documents(spark, {"a": "red lamp"}))
    assert "Aggregate" not in get_physical_plan(stored_index.open().vocabulary)


def test_enable_skew_handling_sets_only_missing_configs(spark, configure):
    force_key, enabled_key = (
        f"spark.sql.adaptive.{name}"
        for name in ("forceOptimizeSkewedJoin", "skewJoin.enabled")
    )
    configure({force_key: "false", enabled_key: "false"})
    spark.conf.unset(force_key)
    assert [
        enable_skew_handling(spark).conf.get(name) for name in (force_key, enabled_key)
    ] == ["true", "false"]


def test_probes_are_broadcast_only_within_size_threshold(spark, monkeypatch):
    index = SearchIndex.of(records.documents(spark, {"a": "red lamp"}))
    query_terms_df = probes.lookup_query_terms(
        index, records.questions(spark, "red lamp")
    )
    query_probes = probes.QueryProbes.of(query_terms_df)
    postings_df = materialize(probes.lookup_query_postings(index, query_terms_df))
    assert "Broadcast" in get_physical_plan(query_probes.meet(postings_df))
    monkeypatch.setattr(probes, "MAX_BROADCAST_BYTES", query_probes.size_in_bytes - 1)
    assert "Broadcast" not in get_physical_plan(query_probes.meet(postings_df))
