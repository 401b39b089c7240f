"""Compare search results with a brute-force BM25 reference in plain Python."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from marketloop.operators import block_search, facets, probes, retrieval
from marketloop.operators.postings import SearchIndex
from marketloop.operators.ranking import rank_hits
from marketloop.operators.semantics import semantic_rerank
from marketloop.plans.indexing import StoredIndex
from marketloop.queries import search
from marketloop.queries.inputs import QueryInputs
from tests import records
from tests.support import column, connect_duckdb, rows

WORDS = [f"w{n}" for n in range(120)]


def generate_texts():
    """Generate texts with Zipfian term frequencies and many duplicate documents to exercise tie-breaking."""
    rng = random.Random(7)

    def random_text(length):
        return " ".join(
            rng.choices(
                WORDS, [1 / (n + 1) ** 1.3 for n in range(len(WORDS))], k=length
            )
        )

    bodies = (
        [random_text(rng.randint(1, 25)) for _ in range(300)]
        + ["w0 w1 w2"] * 150
        + ["", "lonely"]
    )
    rng.shuffle(bodies)
    question_texts = [random_text(rng.randint(1, 7)) for _ in range(150)] + [
        "w1 w0"
    ] * 40
    question_texts += [
        "lonely",
        "lonely w0",
        "unheard",
        "",
        "w3 unheard w3",
        " ".join(WORDS),
        " ".join(WORDS[:40]),
    ]
    return {f"d{n:03d}": body for n, body in enumerate(bodies)}, question_texts


TEXTS, QUESTIONS = generate_texts()
CATEGORIES = {doc_id: ["", "a", "b"][n % 3] for n, doc_id in enumerate(TEXTS)}


def reference_relevance(question):
    counts_by_doc = {doc_id: Counter(text.split()) for doc_id, text in TEXTS.items()}
    mean_length = sum(counts.total() for counts in counts_by_doc.values()) / len(
        counts_by_doc
    )
    scores = Counter()
    for term in set(question.split()):
        matching_docs = {
            doc_id: counts for doc_id, counts in counts_by_doc.items() if term in counts
        }
        idf = math.log(
            1
            + (len(counts_by_doc) - len(matching_docs) + 0.5)
            / (len(matching_docs) + 0.5)
        )
        for doc_id, counts in matching_docs.items():
            scores[doc_id] += (
                idf
                * counts[term]
                * 2.2
                / (counts[term] + 1.2 * (0.25 + 0.75 * counts.total() / mean_length))
            )
    return scores


EXPECTED_RELEVANCE = {
    call_id: reference_relevance(question)
    for call_id, question in enumerate(QUESTIONS, 1)
}


def reference_hits(limit, allowed_ids=TEXTS):
    return [
        (call_id, rank, doc_id, pytest.approx(scores[doc_id]))
        for call_id, scores in EXPECTED_RELEVANCE.items()
        for rank, doc_id in enumerate(
            sorted(
                scores.keys() & allowed_ids, key=lambda k: (-round(scores[k], 6), k)
            )[:limit],
            1,
        )
    ]


@pytest.fixture(
    params=[True, False], ids=["scouted and sliced", "direct and broadcast"]
)
def either_route(request, monkeypatch):
    """Run the test with both execution strategies: the one for very large searches and the regular one."""
    is_large = request.param
    monkeypatch.setattr(retrieval, "SCOUTING_FROM", 0 if is_large else math.inf)
    monkeypatch.setattr(probes, "MAX_BROADCAST_BYTES", 0 if is_large else math.inf)
    monkeypatch.setattr(probes, "POSTINGS_PER_SLICE", 50)
    monkeypatch.setattr(
        facets, "COMMON_PER_BUCKET", 40 if is_large else facets.COMMON_PER_BUCKET
    )


@pytest.fixture(scope="module")
def documents(spark):
    return records.documents(spark, TEXTS, CATEGORIES)


@pytest.fixture(scope="module")
def index(documents):
    return SearchIndex.of(documents)


@pytest.fixture(scope="module")
def questions(spark):
    return records.questions(spark, *QUESTIONS)


@pytest.mark.parametrize("limit", [1, 10])
def test_top_hits_match_reference(index, questions, limit, either_route):
    assert rows(retrieval.top_hits(index, questions, limit)) == reference_hits(limit)


@pytest.mark.parametrize(
    "limit, block, shard", [(1, 1, 10**6), (10, 4, 500), (10, 32, 20)]
)
def test_block_search_matches_reference_for_any_block_and_shard_size(
    index, questions, monkeypatch, limit, block, shard
):
    monkeypatch.setattr(block_search, "DOCUMENTS_PER_BLOCK", block)
    monkeypatch.setattr(block_search, "POSTINGS_PER_SHARD", shard)
    monkeypatch.setattr(block_search, "TERMS_PER_LOT", 300)
    query_terms_df = probes.lookup_query_terms(index, questions)
    assert rows(
        block_search.search_blocks(
            retrieval.compute_term_weights(index, query_terms_df), query_terms_df, limit
        ).hits
    ) == reference_hits(limit)


def test_block_search_is_exact_and_prunes_most_postings_for_long_questions(
    spark, data_dir
):
    inputs = QueryInputs(spark, data_dir("sf0.01"))
    index = SearchIndex.of(
        inputs["documents"].selectExpr("doc_id AS id", "'' AS title", "text AS content")
    )
    turns_df = (
        inputs["conversations"]
        .selectExpr("xxhash64(text) AS call_id", "text AS question")
        .distinct()
    )
    query_terms_df = probes.lookup_query_terms(index, turns_df)
    weights_df = retrieval.compute_term_weights(index, query_terms_df)
    all_scores_df = (
        query_terms_df.join(weights_df, "term")
        .groupBy("call_id", "id")
        .agg(F.sum("weight").alias("relevance"))
    )
    result = block_search.search_blocks(weights_df, query_terms_df, 10)
    assert rows(result.hits) == [
        (*hit[:3], pytest.approx(hit[3]))
        for hit in rows(rank_hits(all_scores_df, "call_id", 10))
    ]
    assert (
        0
        < result.postings_scouted + result.postings_met
        < sum(column(query_terms_df, "df")) / 4
    )


def test_stored_index_hits_match_reference_after_upsert(
    spark, store, documents, questions
):
    stored_index = StoredIndex(store)
    stored_index.rebuild(
        records.documents(spark, dict.fromkeys(list(TEXTS)[::2], "w0 stale"))
    )
    assert rows(
        retrieval.top_hits(stored_index.upload(documents), questions)
    ) == reference_hits(10)


def test_filter_is_applied_before_top_k_limit(
    index, questions, documents, either_route
):
    allowed_ids = [doc_id for doc_id, category in CATEGORIES.items() if category == "a"]
    hits_df = retrieval.top_hits(
        index, questions, among=documents.filter("category = 'a'")
    )
    assert rows(hits_df) == reference_hits(10, allowed_ids)


def test_facets_count_each_matching_document_once(
    index, questions, documents, either_route
):
    counts = Counter(
        (call_id, CATEGORIES[doc_id])
        for call_id, scores in EXPECTED_RELEVANCE.items()
        for doc_id in scores
    )
    assert rows(facets.compute_facet_counts(index, questions, documents)) == sorted(
        (*key, n) for key, n in counts.items()
    )


def test_facet_counts_sum_across_buckets_and_include_null_values(spark):
    """Facet groups of varying size span three buckets, and a rare term occurs with and without the common terms."""
    content_expr = "concat_ws(' ', if(id % 2 = 0, 'even', NULL), if(id % 3 = 0, 'third', NULL), 'n' || id % 33333) AS content"
    documents = spark.range(70_000).selectExpr(
        "id", "'' AS title", content_expr, "nullif(int(log2(id + 1)), 15) AS size"
    )
    question_texts = [
        "even",
        "third even",
        "n1",
        "n1 n2 even",
        "even n2 n1",
        "third n3",
        "none",
    ]
    expected = Counter(
        (call_id, None if (size := int(math.log2(doc_id + 1))) == 15 else size)
        for call_id, question in enumerate(question_texts, 1)
        for doc_id in range(70_000)
        if {*question.split()}
        & {
            "even" * (doc_id % 2 == 0),
            "third" * (doc_id % 3 == 0),
            f"n{doc_id % 33333}",
        }
    )
    counts_df = facets.compute_facet_counts(
        SearchIndex.of(documents),
        records.questions(spark, *question_texts),
        documents,
        "size",
    )
    assert {
        (call_id, size): count for call_id, size, count in counts_df.collect()
    } == expected
    assert "bitmap_or_agg" in counts_df._jdf.queryExecution().executedPlan().toString()


def tie_aware_precision(approx_hits, exact_hits):
    assert [hit[:2] for hit in approx_hits] == [hit[:2] for hit in exact_hits]
    cutoff_scores = {call_id: relevance for call_id, _, _, relevance in exact_hits}
    return sum(
        relevance >= cutoff_scores[call_id] - 1e-6
        for call_id, _, _, relevance in approx_hits
    ) / len(approx_hits)


def test_approximate_hits_are_complete_with_exact_scores_and_high_precision(
    index, questions, either_route
):
    approx_hits = rows(retrieval.approximate_top_hits(index, questions))
    assert len({(call_id, doc_id) for call_id, _, doc_id, _ in approx_hits}) == len(
        approx_hits
    )
    assert all(
        relevance == pytest.approx(EXPECTED_RELEVANCE[call_id][doc_id])
        for call_id, _, doc_id, relevance in approx_hits
    )
    exact_hits = [
        (call_id, rank, doc_id, EXPECTED_RELEVANCE[call_id][doc_id])
        for call_id, rank, doc_id, _ in reference_hits(10)
    ]
    assert tie_aware_precision(approx_hits, exact_hits) >= 0.9


def test_approximate_hits_are_independent_of_execution_strategy(
    index, questions, monkeypatch
):
    baseline = rows(
        retrieval.approximate_top_hits(index, questions), "call_id", "hit_rank", "id"
    )
    monkeypatch.setattr(retrieval, "SCOUTING_FROM", 0)
    monkeypatch.setattr(probes, "MAX_BROADCAST_BYTES", 0)
    assert (
        rows(
            retrieval.approximate_top_hits(index, questions),
            "call_id",
            "hit_rank",
            "id",
        )
        == baseline
    )


def test_audit_widens_approximate_search_that_would_miss_top_hits(spark, monkeypatch):
    """The rarest term occurs only in long documents, which score below short ones containing both other terms."""
    texts = {f"a{n}": f"rare {'padding ' * 60}" for n in range(10)} | {
        f"b{n}": "red lamp" for n in range(40)
    }
    index = SearchIndex.of(
        records.documents(spark, texts | {f"c{n}": "other" for n in range(150)})
    )
    questions_df = records.questions(spark, "rare red lamp")
    exact_hits = rows(retrieval.top_hits(index, questions_df))
    assert (
        tie_aware_precision(
            rows(retrieval.approximate_top_hits(index, questions_df)), exact_hits
        )
        == 1
    )
    monkeypatch.setattr(retrieval, "audited_share", lambda *_: 0)
    assert (
        tie_aware_precision(
            rows(retrieval.approximate_top_hits(index, questions_df)), exact_hits
        )
        == 0
    )


def test_approximate_hits_have_high_precision_on_shop_corpus(spark, data_dir):
    with connect_duckdb(data_dir("sf0.01")) as conn:
        exact_hits = sorted(conn.sql(search.SEARCH_TOPK_SQL).fetchall())
    assert (
        tie_aware_precision(
            rows(search.approx_search_topk(spark, data_dir("sf0.01"))), exact_hits
        )
        >= 0.9
    )


def test_empty_corpus_returns_no_hits(spark, questions):
    assert (
        rows(
            retrieval.top_hits(SearchIndex.of(records.documents(spark, {})), questions)
        )
        == []
    )


def test_reranking_matches_topics_across_languages(spark):
    # Two synthetic languages that never co-occur in a document and share only brand names and a template.
    rng = random.Random(3)
    texts = {}
    topics = range(40)
    for topic in topics:
        for i in range(30):
            words = rng.sample([f"{'ab'[i % 2]}{topic}w{word}" for word in range(8)], 3)
            texts[f"{topic}-{i}"] = (
                f"review score {' '.join(words)} brand{topic} maker{topic}"
            )
    candidates = {
        f"x{topic}": f"review score pedido b{topic}w0 b{topic}w1"
        for topic in topics[:10]
    }
    index = SearchIndex.of(records.documents(spark, texts | candidates))
    questions_df = records.questions(
        spark, *(f"pedido a{topic}w2 a{topic}w3" for topic in topics[:10])
    )
    hits_df = retrieval.top_hits(
        index, questions_df, among=records.documents(spark, candidates)
    )
    relevant_hits = (
        semantic_rerank(index, questions_df, hits_df)
        .filter("id = 'x' || (call_id - 1)")
        .collect()
    )
    assert sum(hit.keyword_rank == 1 for hit in relevant_hits) == 1
    assert sum(hit.hit_rank == 1 for hit in relevant_hits) >= 8


def test_similarity_counts_matched_terms_fully_and_missing_terms_by_latent_cosine(
    spark,
):
    texts = {
        "a": "red red lamp",
        "b": "red rug wool",
        "c": "lamp rug wool unique",
        **dict.fromkeys("defghij", ""),
    }
    index = SearchIndex.of(records.documents(spark, texts))
    questions_df = records.questions(spark, "red rug")
    reranked_df = semantic_rerank(
        index, questions_df, retrieval.top_hits(index, questions_df), dimensions=12
    )

    # Columns: red, lamp, rug, wool. Each term occurs in two documents, so the IDF cancels out.
    matrix = np.array([[1 + math.log(2), 1, 0, 0], [1, 0, 1, 1], [0, 1, 1, 1]])
    cosines = (
        matrix
        / np.linalg.norm(matrix, axis=1)[:, None]
        / np.linalg.norm(np.linalg.pinv(matrix) @ matrix, axis=0)
    )
    expected = [(1 + 0.5 * cosines[0, 2]) / 2, 1, (1 + 0.5 * cosines[2, 0]) / 2]
    assert column(reranked_df, "similarity", "id") == pytest.approx(expected, abs=1e-5)


def test_reranking_ranks_queried_brand_first_more_often_than_keyword_search(
    spark, data_dir
):
    dataset_dir = data_dir("sf0.01")
    questions, _, index = QueryInputs(spark, dataset_dir).searchable()
    rarest_terms_df = (
        probes.lookup_query_terms(index, questions)
        .groupBy("call_id")
        .agg(F.min(struct("df", "term")).alias("rarest"))
    )
    hits_df = search.semantic_rerank(spark, dataset_dir).join(
        rarest_terms_df.select("call_id", "rarest.term"), "call_id"
    )
    brand_ranks = rows(
        hits_df.join(index.postings, ["term", "id"]), "hit_rank", "keyword_rank"
    )
    assert sum(hit_rank == 1 for hit_rank, _ in brand_ranks) > sum(
        keyword_rank == 1 for _, keyword_rank in brand_ranks
    )


def test_reranking_improves_ndcg(spark, data_dir):
    baseline_df, reranked_df = (
        search.search_quality(spark, data_dir("sf0.01"), rerank)
        for rerank in (False, True)
    )
    assert sum(column(reranked_df, "ndcg")) > sum(column(baseline_df, "ndcg"))


def test_reranking_preserves_all_hits(spark, data_dir):
    reranked_df = search.semantic_rerank(spark, data_dir("sf0.001"))
    with connect_duckdb(data_dir("sf0.001")) as conn:
        exact_hits = sorted(
            hit[:3] for hit in conn.sql(search.SEARCH_TOPK_SQL).fetchall()
        )
    assert rows(reranked_df, "call_id", "keyword_rank", "id") == exact_hits
    assert rows(reranked_df, "call_id", "hit_rank") == [hit[:2] for hit in exact_hits]
    assert all(
        -1 <= similarity <= 1 for similarity in column(reranked_df, "similarity")
    )


def test_search_does_not_shuffle_index_or_unscored_pairs(spark, index, shuffles):
    hits_df = retrieval.top_hits(index, records.questions(spark, QUESTIONS[0]))
    assert rows(hits_df) == [hit for hit in reference_hits(10) if hit[0] == 1]
    assert shuffles and not any(
        "tf" in columns or {"probe", "id", "weight"} <= columns
        for _, columns in shuffles
    )


def test_hits_match_reference_when_only_common_term_probes_are_broadcast(
    index, questions, monkeypatch
):
    monkeypatch.setattr(probes, "MAX_BROADCAST_BYTES", 8000)
    query_probes = probes.QueryProbes.of(
        probes.lookup_query_terms(index, questions).filter("NOT is_long")
    )
    common_probes_df, rare_probes = query_probes.divided()
    assert min(column(common_probes_df, "df")) > max(column(rare_probes.distinct, "df"))
    assert 0 < query_probes.size_in_bytes - rare_probes.size_in_bytes <= 8000
    assert rows(retrieval.top_hits(index, questions)) == reference_hits(10)


def test_reranking_shuffles_term_vectors_by_block_and_is_independent_of_block_size(
    index, questions, monkeypatch, shuffles
):
    hits_df = retrieval.top_hits(index, questions.filter("call_id <= 20"))
    shuffles.clear()
    single_block_rows = rows(semantic_rerank(index, questions, hits_df, dimensions=4))
    assert shuffles and not any(
        keys == {"term"} and "id" in columns for keys, columns in shuffles
    )
    monkeypatch.setattr("marketloop.operators.semantics.TOKENS_PER_BLOCK", 300)
    assert (
        rows(semantic_rerank(index, questions, hits_df, dimensions=4))
        == single_block_rows
    )
