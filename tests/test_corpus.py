"""Tests for rendering, storing and indexing search documents."""

import pytest
from pyspark.sql.functions import input_file_name

from marketloop.operators import corpus
from marketloop.operators.corpus import DocumentFilter
from marketloop.operators.postings import SearchIndex
from marketloop.plans.indexing import (
    StoredIndex,
    get_corpus_table,
    index_shop_files,
    upsert_documents,
)
from tests import records
from tests.support import SimulatedCrash, column, rows, table


def test_missing_product_columns_get_defaults_but_blank_values_are_preserved(spark):
    raw_df = table(
        spark, "raw_products", [{"product_id": "p1", "product_width_cm": " 7"}]
    )
    assert rows(
        corpus.product_documents(raw_df.select("line_no", "product_id"), None),
        "id",
        "title",
        "content",
    ) == [
        (
            "03cfcc004a75f3a4a8027f89f4ed3d31",
            "Product p1 — unknown",
            "Product in category: unknown. Name length: 0 chars, description length: 0 chars. "
            "Weight: 0g. Photos: 0. Dimensions: ?x?x? cm.",
        )
    ]
    [content] = column(corpus.product_documents(raw_df, None), "content")
    assert content.endswith("Weight: g. Photos: . Dimensions: x 7x cm.")


def test_uses_latest_translation_even_if_blank(spark):
    product_categories = [
        ("a", "old"),
        ("a", "luz"),
        ("b", "som"),
        ("c", "LUZ"),
        (None, None),
    ]
    product_rows = [
        {"product_id": product_id, "product_category_name": name}
        for product_id, name in product_categories
    ]
    products_df = table(spark, "raw_products", product_rows)
    translations = [("luz", "lamps"), ("luz", "light"), ("som", "audio"), ("som", None)]
    translation_rows = [
        {"product_category_name": raw, "product_category_name_english": english}
        for raw, english in translations
    ]
    translated_df = corpus.translate_categories(
        products_df, table(spark, "category_translations", translation_rows)
    )
    assert rows(translated_df) == [
        ("", "", ""),
        ("a", "luz", "light"),
        ("b", "som", ""),
        ("c", "LUZ", "LUZ"),
    ]


def test_keeps_earlier_review_when_update_is_filtered_out(spark):
    versions = [
        {},
        {"review_comment_message": "No comment"},
        {"review_comment_message": None},
        {"review_score": "4\n"},
    ]
    documents_df = corpus.review_documents(records.raw_reviews(spark, *versions))
    assert column(documents_df, "id") == ["246d49c70ce3f74a9dafe3ceb6217504"]
    assert column(documents_df, "content") == ["Review (score 5.0/5): No title. Good"]


def test_truncates_review_title_but_not_content(spark):
    review = {
        "review_comment_title": "📦" * 201,
        "review_comment_message": " ",
        "review_score": "",
    }
    raw_df = records.raw_reviews(spark, review)
    expected = ("📦" * 200, f"Review (score 0.0/5): {'📦' * 201}.  ", 0.0)
    assert rows(corpus.review_documents(raw_df), "title", "content", "score") == [
        expected
    ]


def test_filters_documents_by_field_and_sorts_in_both_directions(spark):
    scores_and_titles = [("1", "b"), ("2", "B"), ("1", "a"), ("2.5", "c"), ("", "d")]
    reviews = (
        {"review_id": title, "review_score": score, "review_comment_title": title}
        for score, title in scores_and_titles
    )
    documents_df = corpus.review_documents(records.raw_reviews(spark, *reviews))

    def get_titles(*args):
        return column(corpus.filter_documents(documents_df, *args), "title", "position")

    assert get_titles(DocumentFilter(min_score=1, max_score=2)) == ["a", "b", "B"]
    assert get_titles(
        DocumentFilter(category="review", source_file="raw_reviews.csv"),
        ["title"],
        True,
    ) == list("dcbaB")
    assert get_titles(DocumentFilter(title="b", doc_type="Review")) == []
    with pytest.raises(ValueError, match="content"):
        get_titles(DocumentFilter(), ["content"])


def test_indexing_upserts_documents_and_quarantines_invalid_scores(store, tmp_path):
    header = "review_id,order_id,review_score,review_comment_message\n"
    (tmp_path / "raw_products.csv").write_text(
        "product_id,product_category_name\np,luz\n"
    )
    (tmp_path / "raw_reviews.csv").write_text(
        header + 'b,o,five,Fine\nc,o,3,"Two\nlines"\na,o,5,First\n'
    )
    assert rows(index_shop_files(store, str(tmp_path), "shop")) == [
        ("product", 1, 0),
        ("review", 2, 1),
    ]
    assert rows(store["shop_rejected"].read(), "review_id", "review_score") == [
        ("b", "five")
    ]

    (tmp_path / "raw_reviews.csv").write_text(header + "a,o,1,Edited\n")
    index_shop_files(store, str(tmp_path), "shop")
    corpus_df = get_corpus_table(store, "shop").read()
    assert rows(corpus_df, "category", "score") == [
        ("luz", 0.0),
        ("review", 1.0),
        ("review", 3.0),
    ]


def test_upsert_is_atomic_and_reports_change_types(spark, store, stop_before):
    initial_df = records.documents(spark, {"a": "x", "b": "x"})
    updates_df = records.documents(spark, {"b": "y", "c": "y"})
    assert column(upsert_documents(store, initial_df), "change") == ["inserted"] * 2
    stop_before("corpus")
    with pytest.raises(SimulatedCrash):
        upsert_documents(store, updates_df)
    assert rows(get_corpus_table(store).read()) == rows(initial_df)
    merged_rows = rows(upsert_documents(store, updates_df), "id", "content", "change")
    assert merged_rows == [
        ("a", "x", "kept"),
        ("b", "y", "replaced"),
        ("c", "y", "inserted"),
    ]


def collect_index_contents(index):
    return (
        rows(index.postings_with_df()),
        rows(index.vocabulary),
        index.document_count,
        index.mean_length,
    )


def test_index_counts_term_frequencies_and_documents_without_tokens(spark):
    documents_df = records.documents(spark, {"1": "b A b_b", "2": "a a", "3": "?"})
    postings, vocabulary, *corpus_stats = collect_index_contents(
        SearchIndex.of(documents_df)
    )
    assert postings == [("a", "1", 1, 4, 2), ("a", "2", 2, 2, 2), ("b", "1", 3, 4, 1)]
    assert (vocabulary, corpus_stats) == ([("a", 2, 3), ("b", 1, 3)], [3, 2.0])


def test_incremental_index_matches_full_rebuild_after_crash_and_retry(
    spark, store, stop_before
):
    initial = {"1": "old lamp lamp", "2": "lamp", "3": "?", "4": "gone"}
    updates = {"1": "new lamp", "4": "", "5": "rug rug"}
    index = StoredIndex(store)
    index.upload(records.documents(spark, initial))
    stop_before("corpus_vocabulary")
    with pytest.raises(SimulatedCrash):
        index.upload(records.documents(spark, updates))
    index.upload(records.documents(spark, updates))
    assert collect_index_contents(StoredIndex(store).open()) == collect_index_contents(
        SearchIndex.of(records.documents(spark, initial | updates))
    )


def test_postings_are_partitioned_across_tasks(spark, store, monkeypatch):
    for name, limit in {
        "TEXT_BYTES_PER_TASK": 1000,
        "POSTINGS_PER_TASK": 300,
        "MAX_BROADCAST_IDS": 0,
    }.items():
        monkeypatch.setattr(f"marketloop.plans.indexing.{name}", limit)
    initial, updates = (
        {str(n): f"{word} lamp n{n}" for n in range(2000)} for word in ("old", "new")
    )
    index = StoredIndex(store)
    for batch in (initial, updates):
        index.upload(records.documents(spark, batch).coalesce(1))
    postings_df = (
        index.ledger.read()
        .filter("term IS NOT NULL")
        .withColumn("file", input_file_name())
    )
    assert max(column(postings_df.groupBy("file").count(), "count")) < 1000
    assert collect_index_contents(index.open()) == collect_index_contents(
        SearchIndex.of(records.documents(spark, updates))
    )
