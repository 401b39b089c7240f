"""Document expansion that makes reviews searchable by the purchased product, regardless of wording or language.

A review such as "Works beautifully after five weeks" does not name the product, but its order does. Each product's
reviews are grouped with its own document, and the terms that are strongly over-represented relative to the corpus are
the product's *subjects*: its brand, its code, and its name in each language. Each of those documents is then indexed
under all the subjects, at a lower weight than its own terms, and the usual exact search runs on the expanded index.

Each review maps to one product and each product has few subjects, so the index grows by only a few postings per
review, regardless of how many reviews a product or an order has.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from marketloop.functions.text import stable_id, render_template
from marketloop.operators.corpus import PRODUCT_KEY_TEMPLATE
from marketloop.operators.joins import lookup_join
from marketloop.operators.ordering import top_n_per_group
from marketloop.operators.postings import SearchIndex, build_vocabulary
from marketloop.operators.ranking import RANK_DECIMALS
from marketloop.operators.spreading import repartition_large_input
from marketloop.sources.scratch import materialize

SUBJECTS_PER_PRODUCT = 5

# Minimum log-likelihood ratio for a term to be a subject. The false positive rate is about 0.2%.
MIN_EVIDENCE = 4

# Term frequency that a subject adds to each of its product's documents.
SUBJECT_WEIGHT = 0.5

# Approximate number of document tokens per task when merging subjects into the index.
TOKENS_PER_TASK = 1_000_000


def product_links(
    reviews: DataFrame, items: DataFrame, documents: DataFrame
) -> DataFrame:
    """Map each document ``id`` to a ``product_id``, for reviews and for products that have reviews.

    A review maps to the product with the highest spend in its order, with ties broken by the lowest id. Reviews whose
    order has no items are dropped. A product missing from the corpus still groups its reviews.
    """
    reviews = materialize(reviews.select("id", "order_id"))
    reviewed_items = materialize(
        items.select("order_id", "product_id", "price").join(
            reviews, "order_id", "left_semi"
        )
    )
    product_spend = reviewed_items.groupBy("order_id", "product_id").agg(
        (-F.sum("price")).alias("rank")
    )
    top_products = product_spend.groupBy("order_id").agg(
        F.min(struct("rank", "product_id"))["product_id"].alias("product_id")
    )
    review_links = materialize(
        lookup_join(reviews, top_products, "order_id").select("id", "product_id")
    )
    product_doc_links = (
        review_links.select("product_id")
        .distinct()
        .select(stable_id(render_template(PRODUCT_KEY_TEMPLATE)), "product_id")
    )
    return materialize(
        review_links.union(product_doc_links).join(
            documents.select("id"), "id", "left_semi"
        )
    )


def product_subjects(index: SearchIndex, links: DataFrame) -> DataFrame:
    """Return each product's most distinctive terms, ranked by ``subject_rank`` with ties broken by ascending ``term``.

    ``mentions`` is how many of the product's ``document_count`` documents contain the term. ``evidence`` is the Poisson
    log-likelihood ratio of that count against the term's corpus-wide rate (Dunning, 1993).
    """
    doc_counts = links.groupBy("product_id").agg(count("*").alias("document_count"))
    # There are nearly as many term counts as postings, so use a compact surrogate key instead of the product id.
    products = materialize(
        doc_counts.withColumn("product", monotonically_increasing_id())
    )
    product_postings = index.postings.join(links.join(products, "product_id"), "id")
    term_counts = product_postings.groupBy("product", "document_count", "term").agg(
        count("*").alias("mentions")
    )
    term_stats = lookup_join(term_counts, index.vocabulary.select("term", "df"), "term")
    expected_counts = term_stats.withColumn(
        "expected",
        expr(f"double(document_count) * df / {max(index.document_count, 1)}D"),
    )
    scored_terms = expected_counts.withColumn(
        "evidence", expr("mentions * ln(mentions / expected) - mentions + expected")
    )
    significant_terms = scored_terms.filter(
        f"mentions > expected AND evidence >= {MIN_EVIDENCE}"
    )
    order_by = [F.round("evidence", RANK_DECIMALS).desc(), "term"]
    top_terms = top_n_per_group(
        significant_terms, "product", order_by, SUBJECTS_PER_PRODUCT, "subject_rank"
    )
    subjects = top_terms.join(products.drop("document_count"), "product")
    return subjects.select(
        "product_id", "subject_rank", "term", "mentions", "document_count", "evidence"
    )


def expand_index_with_subjects(index: SearchIndex, links: DataFrame) -> SearchIndex:
    """Return an index in which each linked document is also indexed under its product's subjects.

    Document lengths are unchanged. Empty documents get the mean length, as length normalisation would rank them first.
    A large index is partitioned by document: co-located postings take far less space, both here and during search.
    """
    subjects = (
        product_subjects(index, links)
        .groupBy("product_id")
        .agg(collect_list("term").alias("terms"))
    )
    doc_lengths = index.postings.groupBy("id").agg(
        F.max("doc_length").alias("doc_length")
    )
    links_with_length = links.join(doc_lengths, "id", "left").fillna(
        round(index.mean_length), ["doc_length"]
    )
    doc_subjects = lookup_join(links_with_length, subjects, "product_id")
    subject_postings = doc_subjects.select(
        explode("terms").alias("term"),
        "id",
        lit(SUBJECT_WEIGHT).alias("tf"),
        "doc_length",
    )
    all_postings = subject_postings.union(
        index.postings.select(subject_postings.columns)
    )
    all_postings = repartition_large_input(
        all_postings, "id", index.document_count * index.mean_length / TOKENS_PER_TASK
    )
    postings = materialize(
        all_postings.groupBy("term", "id", "doc_length").agg(F.sum("tf").alias("tf"))
    )
    return replace(
        index,
        postings=postings,
        vocabulary=build_vocabulary(postings),
        sorted_by_term=False,
    )
