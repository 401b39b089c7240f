"""Semantic reranking of search hits, using latent semantic analysis (LSA) trained on the corpus itself.

Terms that occur in similar contexts get similar vectors even if they never co-occur in a document. This also
aligns the review languages through their shared brands, headings and scores. The vectors span the leading
singular subspace of the term-document matrix, computed by randomised subspace iteration (Halko, Martinsson
and Tropp, 2011). The matrix is multiplied in blocks of documents, so each term vector is shuffled once per block
rather than once per posting, and only the small Gram matrix (dimensions x dimensions) is collected to the driver.

A few dozen dimensions cannot distinguish individual brands or product codes, so similarity is scored per query
term: an exact match gets full credit, and a document that is only semantically similar gets partial credit.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    expr,
    lit,
    pandas_udf,
    posexplode,
    when,
)
from pyspark.sql.types import StructType

from marketloop.operators.joins import lookup_join
from marketloop.operators.postings import SearchIndex
from marketloop.operators.probes import lookup_query_terms
from marketloop.operators.ranking import RANK_DECIMALS
from marketloop.operators.retrieval import idf_sql
from marketloop.operators.spreading import repartition_large_input
from marketloop.sources.scratch import materialize, materialize_with_metrics

# A term that appears in only one document provides no useful co-occurrence information.
MIN_DOCUMENT_FREQUENCY = 2

# Terms that appear in more than this fraction of documents are template boilerplate with no semantic value.
BOILERPLATE_SHARE = 0.2

# Maximum score of a semantic match. An exact term match scores 1.
SEMANTIC_MATCH_WEIGHT = 0.5

# Weight of keyword relevance (normalised by the question's top hit) when added to the similarity score.
KEYWORD_WEIGHT = 0.2

# Term frequency weight of a posting. Each matrix entry is this weight times the term's IDF.
TF_WEIGHT_EXPR = "(1 + ln(tf)) / sqrt(doc_length)"

# Approximate number of tokens in each block of documents that a task multiplies.
TOKENS_PER_BLOCK = 750_000


def semantic_rerank(
    index: SearchIndex,
    questions: DataFrame,
    hits: DataFrame,
    dimensions: int = 32,
    iterations: int = 1,
) -> DataFrame:
    """Rerank each question's ``hits``, mainly by ``similarity``: the weighted coverage of the query terms.

    Terms are weighted by squared IDF, so the question's topic terms dominate. A term missing from a document is
    scored by the cosine similarity of the term and document vectors. The original rank is kept as ``keyword_rank``.
    """
    vector_cols = [f"axis_{i}" for i in range(dimensions)]
    term_vectors = _compute_term_vectors(index, vector_cols, iterations)

    hit_ids = hits.select("id").distinct()
    filtered_postings = index.postings.select("term", "id", "tf", "doc_length").join(
        hit_ids, "id", "left_semi"
    )
    hit_postings, metrics = materialize_with_metrics(
        filtered_postings, tokens=F.sum("tf")
    )
    doc_vectors = _multiply_term_document_matrix(
        hit_postings, metrics["tokens"] or 0, term_vectors, vector_cols, "id"
    )
    pairs = hits.join(lookup_query_terms(index, questions), "call_id").join(
        hit_postings.drop("doc_length"), ["term", "id"], "left"
    )
    pairs = lookup_join(
        pairs, doc_vectors.select("id", array(vector_cols).alias("found")), "id", "left"
    )
    pairs = pairs.join(
        term_vectors.select("term", array(vector_cols).alias("asked")), "term", "left"
    )
    semantic_score = SEMANTIC_MATCH_WEIGHT * _cosine_similarity(
        _compute_gram_matrix(term_vectors, vector_cols), "asked", "found"
    )
    weighted_pairs = pairs.withColumns(
        {
            "covered": when(col("tf").isNotNull(), 1.0).otherwise(semantic_score),
            "weight": expr(f"pow({idf_sql(index)}, 2)"),
        }
    )
    scored_hits = weighted_pairs.groupBy(
        "call_id", "id", col("hit_rank").alias("keyword_rank"), "relevance"
    ).agg(
        expr(
            f"round(sum(weight * covered) / sum(weight), {RANK_DECIMALS}) AS similarity"
        )
    )
    score_expr = f"similarity + {KEYWORD_WEIGHT}D * relevance / max(relevance) OVER (PARTITION BY call_id)"
    return scored_hits.selectExpr(
        "*", f"round({score_expr}, {RANK_DECIMALS}) AS merit"
    ).selectExpr(
        "call_id",
        "row_number() OVER (PARTITION BY call_id ORDER BY merit DESC, keyword_rank) AS hit_rank",
        "id",
        "similarity",
        "keyword_rank",
        "relevance",
    )


def _compute_term_vectors(
    index: SearchIndex, vector_cols: list[str], iterations: int
) -> DataFrame:
    """Compute term vectors from a deterministic random sign projection, refined by ``iterations`` power iterations."""
    informative_terms = index.vocabulary.where(
        col("df").between(
            MIN_DOCUMENT_FREQUENCY, BOILERPLATE_SHARE * index.document_count
        )
    )
    term_idf = materialize(
        informative_terms.selectExpr("term", f"{idf_sql(index)} AS idf")
    )

    def apply_idf(sums: DataFrame) -> DataFrame:
        return materialize(
            sums.join(term_idf, "term").selectExpr(
                "term", "idf", *(f"idf * {c} AS {c}" for c in vector_cols)
            )
        )

    projections = [
        expr(f"sum(if(xxhash64(seed, {i}) < 0, -strength, strength)) AS {c}")
        for i, c in enumerate(vector_cols)
    ]
    seeded_postings = index.postings.selectExpr(
        "term", "xxhash64(id) AS seed", f"{TF_WEIGHT_EXPR} AS strength"
    )
    term_vectors = apply_idf(seeded_postings.groupBy("term").agg(*projections))
    for _ in range(iterations):
        partial_sums = _multiply_term_document_matrix(
            index.postings,
            index.document_count * index.mean_length,
            term_vectors,
            vector_cols,
            "term",
        )
        term_vectors = apply_idf(
            partial_sums.groupBy("term").agg(*(F.sum(c).alias(c) for c in vector_cols))
        )
    return term_vectors


def _multiply_term_document_matrix(
    postings: DataFrame,
    token_count: float,
    term_vectors: DataFrame,
    vector_cols: list[str],
    output_key: str,
) -> DataFrame:
    """Return document vectors if ``output_key`` is "id", or their weighted sums per term and block (before IDF) if "term"."""

    def multiply_block(entries: pa.Table, vectors: pa.Table) -> pa.Table:
        entries = entries.filter(pc.is_in(entries["term"], vectors["term"]))
        doc_ids = pc.unique(entries["id"])
        term_idx = pc.index_in(entries["term"], vectors["term"]).to_numpy()
        doc_idx = pc.index_in(entries["id"], doc_ids).to_numpy()
        tf_weights = entries["strength"].to_numpy()
        idf = vectors["idf"].to_numpy()
        product = {}
        for c in vector_cols:
            sums = np.bincount(
                doc_idx,
                tf_weights * (idf * vectors[c].to_numpy())[term_idx],
                len(doc_ids),
            )
            if output_key == "term":
                sums = np.bincount(term_idx, tf_weights * sums[doc_idx], len(vectors))
            product[c] = sums.astype(np.float64)
        return pa.table(
            {
                output_key: vectors["term"] if output_key == "term" else doc_ids,
                **product,
            }
        )

    num_blocks = max(math.ceil(token_count / TOKENS_PER_BLOCK), 1)
    block_expr = f"int(pmod(xxhash64(id), {num_blocks})) AS block"
    entries = postings.selectExpr(
        block_expr, "term", "id", f"{TF_WEIGHT_EXPR} AS strength"
    )
    vectors = term_vectors.join(
        postings.selectExpr(block_expr, "term").distinct(), "term"
    )
    entries, vectors = (
        repartition_large_input(df, "block", num_blocks).groupBy("block")
        for df in (entries, vectors)
    )
    schema = StructType(
        [postings.schema[output_key], *(term_vectors.schema[c] for c in vector_cols)]
    )
    return entries.cogroup(vectors).applyInArrow(multiply_block, schema.toNullable())


def _compute_gram_matrix(vectors: DataFrame, vector_cols: list[str]) -> np.ndarray:
    entries = vectors.select(
        posexplode(array(vector_cols)).alias("row", "value"), *vector_cols
    )
    gram = np.zeros((len(vector_cols), len(vector_cols)))
    for row_idx, *values in (
        entries.groupBy("row")
        .agg(*(expr(f"sum(value * {c})") for c in vector_cols))
        .collect()
    ):
        gram[row_idx] = values
    return gram


def _cosine_similarity(gram: np.ndarray, left_col: str, right_col: str) -> Column:
    """Return the cosine similarity of two vector columns after orthonormalising the basis using its Gram matrix."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    nonzero_mask = eigenvalues > eigenvalues.max() * 1e-12
    whitening_matrix = eigenvectors[:, nonzero_mask] / np.sqrt(
        eigenvalues[nonzero_mask]
    )

    @pandas_udf("double")
    def cosine_udf(left: pd.Series, right: pd.Series) -> pd.Series:
        a = np.stack(left) @ whitening_matrix
        b = np.stack(right) @ whitening_matrix
        norm_products = np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1)
        return pd.Series(
            np.divide(
                (a * b).sum(axis=1),
                norm_products,
                out=np.zeros(len(a)),
                where=norm_products > 0,
            )
        )

    zero_vector = array_repeat(lit(0.0), len(gram))
    return cosine_udf(coalesce(left_col, zero_vector), coalesce(right_col, zero_vector))
