"""Count each question's matching documents per facet value, using bitmaps instead of one row per match.

Documents are numbered in facet value order, and each query term gets one bitmap per *bucket* of 32,768 positions.
A question's matches in a bucket are the union of its terms' bitmaps, and each facet value's matches are the set bits
in that value's byte range. The cost therefore does not grow with the number of facet values.

Only common terms have a bitmap in every bucket, and questions with the same common terms share one count. A
question's rare terms then add the documents not yet counted, in the few buckets where those terms occur.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitmap_count, col, explode, expr, lit, substring

from marketloop.operators.joins import lookup_join
from marketloop.operators.ordering import with_row_number
from marketloop.operators.postings import SearchIndex
from marketloop.operators.probes import lookup_query_postings, lookup_query_terms
from marketloop.session import run_concurrently
from marketloop.sources.scratch import materialize, materialize_with_metrics

# A term is common if it averages at least this many documents per bucket, since it then occurs in nearly all buckets.
COMMON_PER_BUCKET = 4


def compute_facet_counts(
    index: SearchIndex,
    questions: DataFrame,
    documents: DataFrame,
    facet: str = "category",
) -> DataFrame:
    """Return the ``doc_count`` of documents that match any query term, per ``call_id`` and ``facet`` value.

    A document counts once even if it matches several terms. Null is a regular value; values with no matches are omitted.
    """
    steps = [
        lambda: lookup_query_terms(index, questions),
        lambda: _assign_bit_positions(documents, facet),
    ]
    query_terms, bit_positions = run_concurrently(
        questions.sparkSession, lambda step: step(), steps
    )
    byte_ranges = bit_positions.groupBy("value", "bucket").agg(
        expr("int(min(bit) DIV 8) + 1 AS first_byte"),
        expr("int(max(bit) DIV 8 - min(bit) DIV 8) + 1 AS bytes"),
    )
    byte_ranges, metrics = materialize_with_metrics(
        byte_ranges, buckets=F.max("bucket")
    )
    buckets = metrics["buckets"] or 1
    steps = [
        _build_term_bitmaps(lookup_query_postings(index, query_terms), bit_positions),
        _group_query_terms(query_terms, buckets),
    ]
    bitmaps, term_groups = run_concurrently(questions.sparkSession, materialize, steps)

    unions = _union_bitmaps(
        term_groups.drop("call_id").dropDuplicates(["terms_id"]), bitmaps, buckets
    ).join(byte_ranges, "bucket")
    match_count, already_counted = (
        bitmap_count(substring(name, "first_byte", "bytes"))
        for name in ("held", "counted")
    )
    group_counts = (
        unions.groupBy("terms_id", "value")
        .agg(F.sum(match_count - already_counted).alias("gain"))
        .filter("gain > 0")
    )
    call_counts = lookup_join(
        term_groups.select("call_id", "terms_id"), group_counts, "terms_id"
    )
    return call_counts.groupBy("call_id", col("value").alias(facet)).agg(
        F.sum("gain").alias("doc_count")
    )


def _assign_bit_positions(documents: DataFrame, facet: str) -> DataFrame:
    """Map each ``id`` to its facet ``value``, ``bucket`` and ``bit``. Seven padding bits stop values sharing a byte."""
    facet_values = documents.select(col(facet).alias("value"), "id")
    padding = (
        facet_values.select("value")
        .distinct()
        .select("value", expr("explode(array_repeat(NULL, 7))"))
    )
    numbered = with_row_number(facet_values.union(padding), ["value", "id"]).filter(
        "id IS NOT NULL"
    )
    return numbered.selectExpr(
        "*",
        "bitmap_bucket_number(position) AS bucket",
        "bitmap_bit_position(position) AS bit",
    )


def _build_term_bitmaps(postings: DataFrame, bit_positions: DataFrame) -> DataFrame:
    """Build a bitmap per term and bucket. Repartition first, or every task would shuffle a full bitmap for a few bits."""
    term_bits = (
        postings.join(bit_positions, "id")
        .select("term", "bucket", "bit")
        .repartition("term", "bucket")
    )
    trimmed_bitmap_expr = (
        "substring(bitmap_construct_agg(bit), 1, int(max(bit) DIV 8) + 1) AS bitmap"
    )
    return term_bits.groupBy("term", "bucket").agg(expr(trimmed_bitmap_expr))


def _group_query_terms(query_terms: DataFrame, buckets: int) -> DataFrame:
    """Return up to two rows per question: its common ``terms``, and its rare ones with the common as ``counted_terms``."""
    common_expr, rare_expr = (
        f"sort_array(collect_list(term) FILTER (WHERE df {op} {COMMON_PER_BUCKET * buckets}))"
        for op in (">=", "<")
    )
    terms_by_call = query_terms.groupBy("call_id").agg(
        expr(f"{common_expr} AS common"), expr(f"{rare_expr} AS rare")
    )
    stack_expr = "stack(2, common, slice(common, 1, 0), true, rare, common, false) AS (terms, counted_terms, everywhere)"
    terms_id_expr = "unhex(sha1(concat_ws(' ', terms, '|', counted_terms))) AS terms_id"
    return (
        terms_by_call.selectExpr("call_id", stack_expr)
        .filter("size(terms) > 0")
        .selectExpr("*", terms_id_expr)
    )


def _union_bitmaps(
    term_groups: DataFrame, bitmaps: DataFrame, buckets: int
) -> DataFrame:
    """Union bitmaps per group and bucket where its terms occur: all matches (``held``) and those already ``counted``."""
    group_terms = term_groups.select(
        "terms_id", "everywhere", explode("terms").alias("term")
    )
    common_terms = group_terms.filter("everywhere").selectExpr(
        "terms_id", f"explode(sequence(1L, {buckets}L)) AS bucket", "term"
    )
    rare_terms = (
        group_terms.filter("NOT everywhere")
        .join(bitmaps.select("term", "bucket"), "term")
        .select(common_terms.columns)
    )
    rare_buckets = lookup_join(
        rare_terms.select("terms_id", "bucket").distinct(), term_groups, "terms_id"
    )
    counted_terms = rare_buckets.selectExpr(
        "terms_id", "bucket", "explode(counted_terms)", "true"
    )
    bitmap_keys = (
        common_terms.union(rare_terms)
        .withColumn("counted", lit(False))
        .union(counted_terms)
    )
    # Sparse bitmaps are small on disk, so without the merge hint Spark might broadcast gigabytes of them.
    return (
        bitmap_keys.join(bitmaps.hint("merge"), ["term", "bucket"])
        .groupBy("terms_id", "bucket")
        .agg(
            expr("bitmap_or_agg(bitmap) AS held"),
            expr("bitmap_or_agg(if(counted, bitmap, NULL)) AS counted"),
        )
    )
