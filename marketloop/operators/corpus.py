"""Build search documents from products and reviews, and filter, sort and compare them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    nullif,
    sha2,
    substring,
)

from marketloop.functions.text import or_default, stable_id, render_template
from marketloop.operators.joins import lookup_join
from marketloop.operators.ordering import last_per_key, with_row_number

SORTABLE_FIELDS = ("title", "score")

# Product columns and the default value to use when a column is missing from the input.
PRODUCT_COLUMN_DEFAULTS = {
    "product_id": "",
    "product_category_name": "unknown",
    "product_name_lenght": "0",
    "product_description_lenght": "0",
    "product_weight_g": "0",
    "product_photos_qty": "0",
    "product_length_cm": "?",
    "product_width_cm": "?",
    "product_height_cm": "?",
}
REVIEW_COLUMN_DEFAULTS = dict.fromkeys(
    (
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
    ),
    "",
)

# Templates for document text and for the keys that document ids are derived from.
PRODUCT_KEY_TEMPLATE = "product|{product_id}"
PRODUCT_TITLE_TEMPLATE = "Product {short_id} — {category}"
PRODUCT_CONTENT_TEMPLATE = (
    "Product in category: {category}. "
    "Name length: {product_name_lenght} chars, description length: {product_description_lenght} chars. "
    "Weight: {product_weight_g}g. Photos: {product_photos_qty}. "
    "Dimensions: {product_length_cm}x{product_width_cm}x{product_height_cm} cm."
)
REVIEW_KEY_TEMPLATE = "review|{review_id}|{order_id}"
REVIEW_CONTENT_TEMPLATE = (
    "Review (score {score}/5): {heading}. {review_comment_message}"
)
DEFAULT_TITLE = "No title"
EMPTY_MESSAGES = ("", "No comment")
SHORT_ID_LENGTH = 8
MAX_TITLE_LENGTH = 200

SCORE_PATTERN = r"\A(\d(\.\d)?)?\z"


def _select_with_defaults(raw_df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    columns = (
        (or_default(name) if name in raw_df.columns else lit(default)).alias(name)
        for name, default in defaults.items()
    )
    return raw_df.select("line_no", *columns)


def build_product_catalogue(
    raw_products: DataFrame, translations: DataFrame | None
) -> DataFrame:
    """Return the latest record for each product, with ``category`` in English where a translation exists."""
    products = last_per_key(
        _select_with_defaults(raw_products, PRODUCT_COLUMN_DEFAULTS),
        "product_id",
        "line_no",
    )
    if translations is None:
        return products.withColumn("category", col("product_category_name"))
    category_names = _select_with_defaults(
        translations, {"product_category_name": "", "product_category_name_english": ""}
    )
    latest_translations = last_per_key(
        category_names, "product_category_name", "line_no"
    ).drop("line_no")
    translated = lookup_join(
        products, latest_translations, "product_category_name", "left"
    )
    return translated.withColumn(
        "category", coalesce("product_category_name_english", "product_category_name")
    )


def translate_categories(
    raw_products: DataFrame, translations: DataFrame | None
) -> DataFrame:
    """Return the raw and English category of each product."""
    products = build_product_catalogue(raw_products, translations)
    return products.selectExpr(
        "product_id", "product_category_name AS raw_category", "category"
    )


def product_documents(
    raw_products: DataFrame,
    translations: DataFrame | None,
    source_file: str = "raw_products.csv",
) -> DataFrame:
    """Build one search document per product."""
    return build_product_catalogue(raw_products, translations).select(
        stable_id(render_template(PRODUCT_KEY_TEMPLATE)).alias("id"),
        render_template(
            PRODUCT_TITLE_TEMPLATE, short_id=substring("product_id", 1, SHORT_ID_LENGTH)
        ).alias("title"),
        render_template(PRODUCT_CONTENT_TEMPLATE).alias("content"),
        lit("product").alias("doc_type"),
        "category",
        lit(0.0).alias("score"),
        lit(source_file).alias("source_file"),
    )


def _filter_reviews_with_text(raw_reviews: DataFrame) -> DataFrame:
    return _select_with_defaults(raw_reviews, REVIEW_COLUMN_DEFAULTS).filter(
        ~col("review_comment_message").isin(*EMPTY_MESSAGES)
    )


def get_invalid_score_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Return the reviews that have text but are not indexed because their score is invalid."""
    return _filter_reviews_with_text(raw_reviews).filter(
        ~col("review_score").rlike(SCORE_PATTERN)
    )


def get_latest_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Return each review's latest indexable record, with its document ``id`` and numeric ``score`` (0 if blank)."""
    valid_reviews = _filter_reviews_with_text(raw_reviews).filter(
        col("review_score").rlike(SCORE_PATTERN)
    )
    keyed_reviews = valid_reviews.withColumns(
        {
            "id": stable_id(render_template(REVIEW_KEY_TEMPLATE)),
            "score": expr("coalesce(try_cast(review_score AS double), 0)"),
        }
    )
    return last_per_key(keyed_reviews, "id", "line_no")


def render_reviews(
    reviews: DataFrame, source_file: str = "raw_reviews.csv"
) -> DataFrame:
    """Render the output of :func:`get_latest_reviews` as search documents, keeping ``line_no`` to order edits."""
    heading = or_default(nullif("review_comment_title", lit("")), DEFAULT_TITLE)
    return reviews.select(
        "id",
        substring(heading, 1, MAX_TITLE_LENGTH).alias("title"),
        render_template(
            REVIEW_CONTENT_TEMPLATE, score=expr("string(score)"), heading=heading
        ).alias("content"),
        lit("review").alias("doc_type"),
        lit("review").alias("category"),
        "score",
        lit(source_file).alias("source_file"),
        "line_no",
    )


def review_documents(
    raw_reviews: DataFrame, source_file: str = "raw_reviews.csv"
) -> DataFrame:
    """Build one search document per review that has text."""
    return render_reviews(get_latest_reviews(raw_reviews), source_file).drop("line_no")


def build_knowledge_corpus(
    raw_products: DataFrame, translations: DataFrame | None, raw_reviews: DataFrame
) -> DataFrame:
    """Union the product and review documents. Their ids derive from different key prefixes, so they do not collide."""
    return product_documents(raw_products, translations).unionByName(
        review_documents(raw_reviews)
    )


def with_upsert_status(
    after: DataFrame, before: DataFrame, upload: DataFrame
) -> DataFrame:
    """Add a ``change`` column with each document's upsert outcome: ``inserted``, ``replaced`` or ``kept``."""
    uploaded_ids = upload.select("id").join(
        before.selectExpr("id", "true AS known"), "id", "left"
    )
    changes = uploaded_ids.selectExpr(
        "id", "if(known, 'replaced', 'inserted') AS change"
    )
    return after.join(changes, "id", "left").fillna("kept", ["change"])


def diff_documents(before: DataFrame, after: DataFrame, key: str = "id") -> DataFrame:
    """Compare two snapshots and return each document's ``after`` values and ``change``; deleted ones keep only the key."""
    change_expr = """CASE WHEN earlier IS NULL THEN 'inserted' WHEN content IS NULL THEN 'deleted'
        WHEN earlier = sha2(content, 256) THEN 'kept' ELSE 'replaced' END"""
    joined = after.join(
        before.select(key, sha2("content", 256).alias("earlier")), key, "full"
    )
    return joined.withColumn("change", expr(change_expr)).drop("earlier")


@dataclass(frozen=True)
class DocumentFilter:
    """Conditions on document fields, all of which must hold. Text is compared exactly; score bounds are inclusive."""

    id: str | None = None
    title: str | None = None
    doc_type: str | None = None
    category: str | None = None
    source_file: str | None = None
    min_score: float | None = None
    max_score: float | None = None

    def condition(self) -> Column:
        """Return the filter as a predicate that Spark can push down to the scan."""
        text_filters = {
            name: getattr(self, name)
            for name in ("id", "title", "doc_type", "category", "source_file")
        }
        predicates = [
            col(name) == value
            for name, value in text_filters.items()
            if value is not None
        ]
        if self.min_score is not None:
            predicates.append(col("score") >= self.min_score)
        if self.max_score is not None:
            predicates.append(col("score") <= self.max_score)
        return reduce(and_, predicates, lit(True))


def filter_documents(
    documents: DataFrame,
    document_filter: DocumentFilter,
    sort_by: Sequence[str] = ("score", "title"),
    descending: bool = False,
) -> DataFrame:
    """Return all matching documents with their ``position`` in the requested sort order; ``id`` breaks ties."""
    if invalid_fields := [name for name in sort_by if name not in SORTABLE_FIELDS]:
        raise ValueError(
            f"Documents sort by {SORTABLE_FIELDS}, not by {invalid_fields}"
        )
    direction = desc if descending else asc
    return with_row_number(
        documents.filter(document_filter.condition()), [*map(direction, sort_by), "id"]
    )


def category_facets(documents: DataFrame) -> DataFrame:
    """Count documents per category and rank the categories by descending count."""
    counts = documents.groupBy("category").agg(count("*").alias("doc_count"))
    ranked = with_row_number(counts, [desc("doc_count"), "category"])
    return ranked.selectExpr("category", "doc_count", "int(position) AS facet_rank")
