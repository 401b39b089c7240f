"""Embedding deduplication using connected components of the NN-descent similarity graph within each label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    first,
    lit,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from marketloop.llm.contraction import find_connected_components
from marketloop.llm.nn_descent import NNDescent
from marketloop.llm.steps import deduplicate_by_key, stored

VALID_VECTOR_SQL = """
    vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x <> 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))
"""


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float, **options: float
) -> DataFrame:
    """Group rows of ``vec_id``, ``embedding`` and ``label`` into components of near-duplicate vectors.

    Returns ``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``audited_recall``. Vectors with the same label
    are linked if their cosine similarity, in double precision, is at least ``threshold``. Each component is
    identified by its minimum id, and that vector is kept. Exact duplicates are collapsed before the search and count
    as links of each other. ``options`` are passed to :class:`NNDescent`. When links are rare, recall is measured on
    synthetic pairs exactly at the threshold.

    A vector has no links if it is null, empty or zero, contains a null or non-finite value, or has a null label.
    Vectors of different dimensions are never linked. Rows with a null id have no links or component and are kept.
    For duplicate ids, the row with the maximum (embedding, label) is used. Other columns are ignored, and empty
    input produces empty output.
    """
    if not -1 < threshold <= 1:
        raise ValueError("The threshold must be above -1 and at most 1")
    input_df = vectors.select(col("vec_id").cast("long"), "embedding", "label")
    deduplicated = deduplicate_by_key(input_df, "vec_id", struct("embedding", "label"))
    digest = unhex(sha2(to_json(struct("label", "embedding")), 256))
    hashed = stored(
        deduplicated.withColumn("digest", when(expr(VALID_VECTOR_SQL), digest))
    )
    distinct_vectors = (
        hashed.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("node"),
            count("*").alias("copies"),
            first(xxhash64("label", size("embedding"))).alias("block"),
            first("embedding").alias("vector"),
        )
    )
    nodes = stored(distinct_vectors)
    pairs, cores, recall = NNDescent(threshold, **options).links(nodes.drop("digest"))

    pair_counts = pairs.join(
        nodes.select(col("node").alias("other"), "copies"), "other"
    ).select("node", "copies")
    neighbour_counts = pair_counts.union(cores.select("node", "linked_copies"))
    degrees = neighbour_counts.groupBy("node").agg(F.sum("copies").alias("degree"))
    roots = find_connected_components(
        pairs.select("node", "other").union(cores.select("node", "core"))
    )
    components = (
        nodes.join(degrees, "node", "left")
        .join(roots, "node", "left")
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(degree, 0) AS n_links",
            "coalesce(root, node) AS component_id",
        )
    )
    valid_df = hashed.join(components, "digest").select(
        "vec_id", "n_links", "component_id"
    )
    invalid_df = hashed.filter("digest IS NULL").selectExpr("vec_id", "0L", "vec_id")
    recall_col = lit(recall).cast("double")
    return valid_df.union(invalid_df).withColumns(
        {"kept": expr("vec_id <=> component_id"), "audited_recall": recall_col}
    )
