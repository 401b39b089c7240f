"""Queries for the search corpus and its inverted index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketloop.operators import corpus
from marketloop.operators.corpus import DocumentFilter
from marketloop.plans.indexing import StoredIndex
from marketloop.queries.inputs import QueryInputs
from marketloop.sources.store import Store

LOW_SCORED_REVIEWS = DocumentFilter(doc_type="review", min_score=1, max_score=2)


def translate_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's raw category and its English translation, falling back to the raw name."""
    return QueryInputs(spark, data_dir).categories()


def product_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one search document per product."""
    inputs = QueryInputs(spark, data_dir)
    return corpus.product_documents(
        inputs["raw_products"], inputs["category_translations"]
    )


def review_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one search document per review that has comment text."""
    return corpus.review_documents(QueryInputs(spark, data_dir)["raw_reviews"])


def filter_documents(
    spark: SparkSession,
    data_dir: str,
    wanted: DocumentFilter = LOW_SCORED_REVIEWS,
    sort_by: Sequence[str] = ("score", "title"),
) -> DataFrame:
    """Return the documents matching a filter (low-scored reviews by default), numbered in sort order."""
    return corpus.filter_documents(
        QueryInputs(spark, data_dir).documents(), wanted, sort_by
    )


def category_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents per category and rank the categories by descending count."""
    return corpus.category_facets(QueryInputs(spark, data_dir).documents())


def search_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and persist the inverted index, and return its postings with document frequencies."""
    return (
        StoredIndex(Store.temporary(spark))
        .rebuild(QueryInputs(spark, data_dir).documents())
        .postings_with_df()
    )


CATALOGUE_SQL = """
SELECT p.*, coalesce(english, product_category_name) AS category
FROM (FROM (SELECT line_no, coalesce(COLUMNS(* EXCLUDE line_no), '') FROM raw_products)
      QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY line_no DESC) = 1) p
LEFT JOIN (SELECT coalesce(product_category_name, '') AS raw_name,
                  arg_max(coalesce(product_category_name_english, ''), line_no) AS english
           FROM category_translations GROUP BY 1) ON raw_name = product_category_name"""

TRANSLATE_CATEGORIES_SQL = f"SELECT product_id, product_category_name AS raw_category, category FROM ({CATALOGUE_SQL})"

PRODUCT_DOCUMENTS_SQL = f"""
SELECT left(sha256('product|' || product_id), 32) AS id,
       'Product ' || left(product_id, 8) || ' — ' || category AS title,
       printf('Product in category: %s. Name length: %s chars, description length: %s chars. '
              || 'Weight: %sg. Photos: %s. Dimensions: %sx%sx%s cm.',
              category, product_name_lenght, product_description_lenght, product_weight_g, product_photos_qty,
              product_length_cm, product_width_cm, product_height_cm) AS content,
       'product' AS doc_type, category, 0::DOUBLE AS score, 'raw_products.csv' AS source_file
FROM ({CATALOGUE_SQL})"""

RENDERED_REVIEWS_SQL = r"""
SELECT left(sha256('review|' || review_id || '|' || order_id), 32) AS id, left(heading, 200) AS title,
       printf('Review (score %.1f/5): %s. %s', score, heading, review_comment_message) AS content,
       'review' AS doc_type, 'review' AS category, score, 'raw_reviews.csv' AS source_file, line_no
FROM (SELECT *, coalesce(try_cast(review_score AS DOUBLE), 0) AS score,
             if(review_comment_title = '', 'No title', review_comment_title) AS heading
      FROM (SELECT line_no, coalesce(COLUMNS(* EXCLUDE line_no), '') FROM raw_reviews))
WHERE review_comment_message NOT IN ('', 'No comment') AND regexp_full_match(review_score, '|[0-9]|[0-9]\.[0-9]')"""

REVIEW_DOCUMENTS_SQL = f"""
SELECT * EXCLUDE line_no FROM ({RENDERED_REVIEWS_SQL})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1"""

CORPUS_SQL = f"FROM ({PRODUCT_DOCUMENTS_SQL}) UNION ALL FROM ({REVIEW_DOCUMENTS_SQL})"

FILTER_DOCUMENTS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY score, title, id) AS position
FROM ({CORPUS_SQL}) WHERE doc_type = 'review' AND score BETWEEN 1 AND 2"""

CATEGORY_FACETS_SQL = f"""
SELECT category, count(*) AS doc_count, (row_number() OVER (ORDER BY count(*) DESC, category))::INTEGER AS facet_rank
FROM ({CORPUS_SQL}) GROUP BY category"""

SEARCH_POSTINGS_SQL = rf"""
SELECT term, id, count(*) AS tf, (sum(count(*)) OVER (PARTITION BY id))::BIGINT AS doc_length,
       count(*) OVER (PARTITION BY term) AS df
FROM (SELECT id, unnest(regexp_extract_all(lower(title || ' ' || content), '[\pL\pN]+')) AS term FROM ({CORPUS_SQL}))
GROUP BY term, id"""
