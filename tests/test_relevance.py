"""Test product-based index expansion and learned reranking. All reviews, languages and labels are synthetic."""

import math
import random
import statistics
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import lit

from marketloop.models.relevance import RelevanceModel, retrieve_candidates
from marketloop.operators import corpus, loading, retrieval, subjects
from marketloop.operators.assessment import compare_rankings, deduplicate_questions
from marketloop.operators.postings import SearchIndex
from marketloop.plans.relevance import LabeledSearch
from marketloop.queries import search
from marketloop.sources.datasets import create_local_df
from tests import records
from tests.support import column, rows, table, utc

LINKS_SCHEMA = "id string, product_id string"
CUTOFF = date(2024, 11, 1)

# Review texts in two languages. Neither contains the sentiment terms used in the questions.
TEXTS_BY_SENTIMENT = {
    "complaints": ["broken refund", "kaputo furioso"],
    "praise": ["lovely sturdy", "belo forte"],
}


def test_review_links_to_highest_spend_product_in_order(spark):
    item_rows = [
        ("o1", "dear", "15"),
        ("o1", "twice", "8"),
        ("o1", "twice", "8"),
        ("o2", "b", "5"),
        ("o2", "a", "5"),
    ]
    item_rows += [("o2", "faulty", "free"), ("silent", "dear", "15")]
    items_df = records.raw_items(
        spark,
        *(dict(zip(("order_id", "product_id", "price"), item)) for item in item_rows),
    )
    review_rows = [
        {"order_id": order_id} for order_id in ("o1", "o1", "o2", "unknown", None)
    ]
    raw_reviews_df = records.raw_reviews(
        spark, *review_rows, {"order_id": "silent", "review_comment_message": None}
    )
    products_df = table(
        spark, "raw_products", [{"product_id": "twice"}, {"product_id": "dear"}]
    )
    documents_df = corpus.build_knowledge_corpus(products_df, None, raw_reviews_df)
    links_df = subjects.product_links(
        corpus.get_latest_reviews(raw_reviews_df),
        loading.parse_valid_records(items_df, loading.ITEMS_SPEC),
        documents_df,
    )
    assert rows(
        links_df.join(documents_df, "id", "left"), "product_id", "doc_type"
    ) == [("a", "review"), ("twice", "product"), ("twice", "review")]


def test_product_subjects_match_reference_with_skewed_product(spark):
    rng = random.Random(1)
    product_by_doc = {
        f"d{n}": "hot" if n % 3 == 0 else f"p{rng.randrange(40)}" for n in range(600)
    }
    tokens_by_doc = {
        doc_id: [
            *rng.choices([f"{product}w{n}" for n in range(8)], k=3),
            "review",
            f"any{rng.randrange(9)}",
        ]
        for doc_id, product in product_by_doc.items()
    }
    doc_freq = Counter(
        term for tokens in tokens_by_doc.values() for term in set(tokens)
    )
    expected = []
    for product, doc_count in Counter(product_by_doc.values()).items():
        product_doc_freq = Counter(
            term
            for doc_id in product_by_doc
            if product_by_doc[doc_id] == product
            for term in set(tokens_by_doc[doc_id])
        )
        rates = [
            (term, count, doc_count * doc_freq[term] / 600)
            for term, count in product_doc_freq.items()
        ]
        scored_terms = [
            (-round(n * math.log(n / rate) - n + rate, 6), term, n)
            for term, n, rate in rates
            if n > rate
        ]
        top_terms = [
            (term, count)
            for neg_score, term, count in sorted(scored_terms)[:5]
            if -neg_score >= 4
        ]
        expected += [
            (product, rank, term, count, doc_count)
            for rank, (term, count) in enumerate(top_terms, 1)
        ]

    index = SearchIndex.of(
        records.documents(
            spark,
            {doc_id: " ".join(tokens) for doc_id, tokens in tokens_by_doc.items()},
        )
    )
    links_df = create_local_df(spark, product_by_doc.items(), LINKS_SCHEMA)
    assert rows(subjects.product_subjects(index, links_df).drop("evidence")) == sorted(
        expected
    )
    assert (
        0
        < subjects.expand_index_with_subjects(index, links_df).postings.count()
        - index.postings.count()
        <= 5 * 600
    )


def test_expanded_index_ranks_linked_reviews_below_direct_matches(spark):
    lamp_texts = {
        "named": "bright lamp",
        "again": "lamp works",
        "foreign": "belo lumo",
        "wordless": None,
    }
    other_texts = {f"other{n}": "belo rug" for n in range(200)}
    index = SearchIndex.of(records.documents(spark, lamp_texts | other_texts))
    questions_df = records.questions(spark, "Which lamp?")
    links_df = create_local_df(
        spark,
        [(doc_id, "p1") for doc_id in lamp_texts] + [("other0", "p2")],
        LINKS_SCHEMA,
    )
    assert column(retrieval.top_hits(index, questions_df), "id", "hit_rank") == [
        "again",
        "named",
    ]
    expanded_hits_df = retrieval.top_hits(
        subjects.expand_index_with_subjects(index, links_df), questions_df
    )
    assert column(expanded_hits_df, "id", "hit_rank") == [
        "again",
        "named",
        "foreign",
        "wordless",
    ]


@pytest.fixture(scope="module")
def shop(spark):
    """Build 30 brands with one review per sentiment and language. Ten have only inverted, post-cutoff labels."""
    combinations = [
        (brand, sentiment, language)
        for brand in range(30)
        for sentiment in TEXTS_BY_SENTIMENT
        for language in (0, 1)
    ]
    texts = {
        f"{sentiment}-{brand}-{language}": f"brand{brand} {TEXTS_BY_SENTIMENT[sentiment][language]}"
        for brand, sentiment, language in combinations
    }
    opposite = dict(zip(TEXTS_BY_SENTIMENT, reversed(TEXTS_BY_SENTIMENT)))
    labels = (
        {
            "question": f"any {sentiment} about brand{brand}?",
            "document_id": f"{sentiment if brand < 20 else opposite[sentiment]}-{brand}-{language}",
            "judged_at": utc("2024-10-31 23:59" if brand < 20 else "2024-11-01"),
        }
        for brand, sentiment, language in combinations
    )
    documents_df = records.documents(spark, texts)
    labels = table(spark, "relevance_labels", labels, grade=2)
    labeled_search = LabeledSearch(
        documents_df,
        SearchIndex.of(documents_df),
        create_local_df(spark, [], LINKS_SCHEMA),
        labels,
        CUTOFF,
    )
    question_texts = [
        f"Any {sentiment} about brand{brand}?"
        for brand in range(30)
        for sentiment in TEXTS_BY_SENTIMENT
    ]
    calls_df = records.questions(
        spark, *question_texts, question_texts[-1].upper(), "unheard of"
    )
    questions_df = deduplicate_questions(calls_df)
    return (
        labeled_search,
        calls_df,
        questions_df,
        retrieve_candidates(labeled_search.index, questions_df, documents_df),
    )


def test_requested_sentiment_ranks_first_across_languages_and_held_out_brands(shop):
    labeled_search, calls_df, _, _ = shop
    top_hits = rows(
        labeled_search.hits(calls_df).filter("hit_rank <= 2").join(calls_df, "call_id"),
        "call_id",
        "question",
        "id",
    )
    assert [call_id for call_id, _, _ in top_hits] == sorted(2 * list(range(1, 62)))
    assert all(
        question.lower() == "any {} about brand{}?".format(*doc_id.split("-"))
        for _, question, doc_id in top_hits
    )


def test_model_trains_on_pre_cutoff_labels_and_ranks_the_same_after_reload(
    spark, shop, tmp_path
):
    labeled_search, _, questions_df, candidates_df = shop
    examples_df = labeled_search.examples(questions_df, candidates_df)
    assert rows(examples_df, "call_id", "grade") == [
        (call_id, grade) for call_id in range(1, 41) for grade in (0, 0, 2, 2)
    ]
    model = RelevanceModel.fit(examples_df)
    assert model.cues == ["about", "any", "complaints", "praise"]
    model.save(spark, str(tmp_path / "model"))
    assert rows(
        RelevanceModel.load(spark, str(tmp_path / "model")).rerank(candidates_df)
    ) == rows(model.rerank(candidates_df))


@pytest.mark.parametrize("taught", ["false", "true"], ids=["no grades", "equal grades"])
def test_model_without_training_signal_preserves_search_order(shop, taught):
    candidates_df = shop[-1]
    reranked_df = RelevanceModel.fit(
        candidates_df.filter(taught).withColumn("grade", lit(1))
    ).rerank(candidates_df, 3)
    top_candidates_df = candidates_df.filter("search_rank <= 3")
    assert rows(reranked_df, "call_id", "hit_rank", "id") == rows(
        top_candidates_df, "call_id", "search_rank", "id"
    )


def test_compare_rankings_pairs_metrics_by_question(spark):
    def make_metrics_df(*ndcgs):
        metric_rows = [(f"q{i}", 0.5, 1.0, ndcg) for i, ndcg in enumerate(ndcgs)]
        return create_local_df(
            spark,
            metric_rows,
            "question string, recall double, reciprocal_rank double, ndcg double",
        )

    old, new = rows(
        compare_rankings(
            {
                "old": make_metrics_df(0.1, 0.9, 0.5),
                "new": make_metrics_df(0.5, 0.8, 0.5),
            },
            "old",
        )
    )
    assert old == pytest.approx((0, "old", 3, 0.5, 1, 0.5, 0, 0, 0, 0))
    assert new == pytest.approx(
        (1, "new", 3, 0.5, 1, 0.6, 0.1, statistics.stdev([0.4, -0.1, 0]) / 3**0.5, 1, 1)
    )


def test_each_ranking_step_improves_ndcg_on_held_out_questions(spark, data_dir):
    steps = (
        search.ranking_comparison(spark, data_dir("sf0.1")).orderBy("step").collect()
    )
    keywords, linked, shared_words, word_pairs = steps
    assert len({step.question_count for step in steps}) == 1
    assert keywords.ndcg < linked.ndcg < shared_words.ndcg < word_pairs.ndcg
    assert (
        linked.ndcg_gain > 3 * linked.gain_error
        and word_pairs.ndcg_gain > 3 * word_pairs.gain_error
    )


def test_large_expanded_index_colocates_postings_by_document(
    spark, monkeypatch, shuffles
):
    texts = {f"d{n}": f"review {f'brand{n % 20}' * (n < 160)}" for n in range(200)}
    index = SearchIndex.of(records.documents(spark, texts))
    links_df = create_local_df(
        spark, [(f"d{n}", f"p{n % 20}") for n in range(200)], LINKS_SCHEMA
    )
    baseline = rows(subjects.expand_index_with_subjects(index, links_df).postings)
    shuffles.clear()
    monkeypatch.setattr(subjects, "TOKENS_PER_TASK", 100)
    assert (
        len(baseline) == 400
        and rows(subjects.expand_index_with_subjects(index, links_df).postings)
        == baseline
    )
    assert shuffles and not any(
        "term" in keys and {"id", "product_id"} & keys for keys, _ in shuffles
    )


def test_candidate_terms_are_added_after_last_shuffle_and_preserved_in_examples(
    shop, shuffles
):
    labeled_search, _, questions_df, _ = shop
    candidates_df = retrieve_candidates(
        labeled_search.index, questions_df, labeled_search.documents
    )
    assert shuffles and not any(
        "written" in columns or keys == {"term", "id"} for keys, columns in shuffles
    )
    examples_df = labeled_search.examples(questions_df, candidates_df)
    assert (
        examples_df.count() == 160
        and examples_df.select(candidates_df.columns).exceptAll(candidates_df).isEmpty()
    )


def test_items_are_filtered_to_reviewed_orders_before_aggregation(spark, shuffles):
    items_df = loading.parse_valid_records(
        records.raw_items(spark, {}, {"order_id": "silent"}), loading.ITEMS_SPEC
    )
    reviews_df = create_local_df(spark, [("r1", "o1")], "id string, order_id string")
    assert rows(subjects.product_links(reviews_df, items_df, reviews_df)) == [
        ("r1", "p1")
    ]
    assert next(keys for keys, columns in shuffles if "product_id" in columns) == {
        "order_id"
    }
