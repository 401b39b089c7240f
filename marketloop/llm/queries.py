"""Queries that apply the corpus operators to a data directory's full tables, with DuckDB SQL where expressible."""

from __future__ import annotations

import hashlib
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    posexplode,
    size,
    try_add,
    try_multiply,
    try_subtract,
    xxhash64,
    zip_with,
)

from marketloop.llm.bpe import BytePairCodec, encode_texts
from marketloop.llm.clustering import assign_clusters, summarize_clusters, fit_centroids
from marketloop.llm.decontamination import match_benchmark, matched_chars
from marketloop.llm.embedding_dedup import find_near_duplicate_vectors
from marketloop.llm.language import fit_language_model, identify_languages
from marketloop.llm.lm_scoring import score_documents
from marketloop.llm.minhash import find_near_duplicates
from marketloop.llm.secret_scan import scan_secrets
from marketloop.llm.sharding import assign_shards
from marketloop.llm.steps import salted_join, stored
from marketloop.llm.token_files import read_token_files, write_token_files
from marketloop.llm.tokenizing import resolve_tokenizer_path
from marketloop.llm.vectors import quantise_vector
from marketloop.llm.warc import read_records, write_archives
from marketloop.llm.whitening import fit_whitening, whiten
from marketloop.operators.spreading import repartition_small_input
from marketloop.sources.datasets import read_dataset
from marketloop.sources.scratch import scratch_folder
from marketloop.sources.store import Store

TOKENIZER = "word_bpe_49k.json"


def held_out(num_folds: int) -> Column:
    """Flag documents in the one fold of ``num_folds`` excluded from training. Null ids are always held out."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % num_folds == 0, lit(True)
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_dataset(spark, data_dir, "documents"), "doc_id")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking those whose four-word shingles have a Jaccard similarity >= 80%."""
    return find_near_duplicates(
        _documents(spark, data_dir), shingle_words=4, min_percent=80
    )


DOCUMENT_WORDS_SQL = rf"""
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
"""

DOCUMENT_COMPONENTS_SQL = f"""
    WITH RECURSIVE shingles AS (
        SELECT doc_id, unnest(list_distinct(
            [array_to_string(words[place:place + 3], ' ') FOR place IN range(1, greatest(len(words) - 2, 2))]
        )) AS shingle
        FROM ({DOCUMENT_WORDS_SQL}) WHERE len(words) > 0
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), shared AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ), links AS MATERIALIZED (
        SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
    ), reached AS (
        SELECT doc_id, doc_id AS target FROM documents
        UNION SELECT doc_id, other FROM reached JOIN links ON one = target
    )
    SELECT doc_id, n_shingles, min(target) AS component_id, min(target) = doc_id AS kept
    FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight byte-balanced shards, keeping identical texts in the same shard."""
    return assign_shards(read_dataset(spark, data_dir, "documents"), 8).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    codec = BytePairCodec(resolve_tokenizer_path(TOKENIZER, tokenizer_dir))
    return encode_texts(_documents(spark, data_dir), codec, decode=True).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and near-duplicate component, at cosine similarity >= 0.93 within its label."""
    return find_near_duplicate_vectors(
        read_dataset(spark, data_dir, "embeddings"), 0.93
    )


EMBEDDING_COMPONENTS_SQL = """
    WITH RECURSIVE usable AS MATERIALIZED (
        SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
    ), links AS MATERIALIZED (
        SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b USING (label)
        WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
    ), reached AS (
        SELECT vec_id, vec_id AS target FROM embeddings
        UNION SELECT vec_id, other FROM reached JOIN links ON one = target
    )
    SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
        min(target) AS component_id, min(target) = vec_id AS kept
    FROM reached GROUP BY vec_id
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one fifth of the documents from training."""
    docs = _documents(spark, data_dir)
    model = fit_language_model(docs.filter(~held_out(5)))
    return identify_languages(docs, model).select(
        "doc_id", held_out(5).alias("held_out"), "lang_pred", "score"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through WARC archives. Revisit records take their size and digest from the original response."""
    folder = scratch_folder(spark, "crawl")
    records = read_records(
        write_archives(read_dataset(spark, data_dir, "pages"), folder), folder
    )
    metadata = stored(
        records.withColumn("payload_bytes", octet_length("payload").cast("long")).drop(
            "payload", "url"
        )
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    responses = metadata.filter("record_type = 'response'")
    targets = responses.selectExpr(
        "record_id AS refers_to_id", "page_id AS refers_to", *payload_cols
    )
    unresolved_revisits = metadata.filter("record_type = 'revisit'").drop(*payload_cols)
    revisits = salted_join(
        unresolved_revisits, targets, "refers_to_id", xxhash64("position")
    )
    resolved = responses.unionByName(revisits, allowMissingColumns=True)
    return resolved.select(
        "page_id",
        *payload_cols,
        "record_type",
        "refers_to",
        col("position").alias("index_position"),
    )


PAGE_REVISITS_SQL = """
    SELECT page_id, strlen(html) AS payload_bytes,
        if(row_number() OVER copies = 1, 'response', 'revisit') AS record_type,
        if(row_number() OVER copies > 1, min(page_id) OVER copies, NULL) AS refers_to
    FROM (SELECT DISTINCT page_id, coalesce(url, '') AS url, coalesce(html, '') AS html FROM pages)
    WINDOW copies AS (PARTITION BY html ORDER BY page_id, url)
"""


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 90% of the documents."""
    return score_documents(_documents(spark, data_dir), ~held_out(10))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages, with the matched items and matched character count."""
    return match_benchmark(
        _documents(spark, data_dir), read_dataset(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").alias("n_passages"),
        matched_chars().alias("matched_chars"),
        array_min("matches.edits").alias("least_edits"),
        array_distinct("matches.item_id").alias("benchmark_items"),
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write Huffman-coded token files and read back each document's offset, token count and checksum."""
    folder = scratch_folder(spark, "tokens")
    docs = read_dataset(spark, data_dir, "documents")
    write_token_files(
        docs, folder, resolve_tokenizer_path(TOKENIZER, tokenizer_dir), end_id=2
    )
    return read_token_files(spark, folder).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def _load_quantised_embeddings(
    spark: SparkSession, data_dir: str, origin: int = 0
) -> DataFrame:
    """Load the embeddings whose values are all finite, quantised to an integer ``point`` in steps of 1/64."""
    embeddings = read_dataset(spark, data_dir, "embeddings")
    return stored(
        embeddings.select(
            "vec_id", quantise_vector("embedding", 64, origin).alias("point")
        )
    ).filter("point IS NOT NULL")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's coordinate on the 16 leading components, fitted on a grid that lies far from the origin.

    ``deviation`` is the exact squared distance from the mean, times the square of the ``n`` distinct points; it is
    null where a long cannot hold it. A vector of an unusual length has neither that nor coordinates.
    """
    points = _load_quantised_embeddings(spark, data_dir, origin=1_000_000)
    model = fit_whitening(points, "point", components=16)
    n = lit(model.count).cast("long")
    sums = lit(list(model.sums)).cast("array<long>")
    scaled_diffs = zip_with(
        "point", sums, lambda x, axis_sum: try_subtract(try_multiply(n, x), axis_sum)
    )
    deviation = aggregate(
        scaled_diffs,
        lit(0).cast("long"),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )
    explained = lit(model.explained.tolist()).cast("array<double>")
    whitened = whiten(points, model, "point").withColumns(
        {"n": n, "deviation": deviation}
    )
    exploded = whitened.select(
        "vec_id", "n", "deviation", "whitened", posexplode(explained)
    )
    return exploded.selectExpr(
        "vec_id",
        "pos + 1 AS component",
        "n",
        "deviation",
        "whitened[pos] AS whitened",
        "col AS explained",
        f"{model.identity_error!r}D AS identity_error",
    )


GRID_POINTS_SQL = """
    SELECT vec_id, [try_cast(floor(64 * x::DOUBLE) AS BIGINT) FOR x IN embedding] AS point FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
"""

EMBEDDING_DEVIATIONS_SQL = f"""
    WITH points AS MATERIALIZED (FROM ({GRID_POINTS_SQL}) WHERE len(point) = 64), axes AS (
        SELECT axis, count(*) AS n, sum(point[axis]) AS total
        FROM (SELECT DISTINCT point FROM points), range(1, 65) axes(axis) GROUP BY axis
    )
    SELECT vec_id, n, sum((n * point[axis] - total) * (n * point[axis] - total))::BIGINT AS deviation
    FROM points, axes GROUP BY ALL
"""


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with three iterations of exact k-means (k=16), adding inertia and a centroid digest."""
    points = _load_quantised_embeddings(spark, data_dir)
    centroids = fit_centroids(points, "point", 64, clusters=16, rounds=3, seed=1)
    assigned = stored(assign_clusters(points, centroids, "point").drop("point")).filter(
        "cluster IS NOT NULL"
    )
    inertia_by_cluster = dict(summarize_clusters(assigned).drop("members").collect())
    inertias = lit(
        [inertia_by_cluster.get(cluster_id, 0) for cluster_id in range(len(centroids))]
    ).cast("array<long>")
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids.tolist()
    ]
    return assigned.withColumns(
        {
            "cluster_inertia": inertias[col("cluster")],
            "inertia": aggregate(inertias, lit(0).cast("long"), try_add),
            "centroid_sha256": lit(digests).cast("array<string>")[col("cluster")],
        }
    )


NEAREST_CENTROIDS_SQL = """
    SELECT *, list_sum([(x[1] - x[2]) * (x[1] - x[2]) FOR x IN list_zip(point, centroid)])::BIGINT AS distance
    FROM points, {centroids} QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
"""

MOVED_CENTROIDS_SQL = f"""
    SELECT cluster, coalesce(moved, centroid) AS centroid FROM {{centroids}} LEFT JOIN (
        SELECT cluster, list(mean ORDER BY axis) AS moved FROM (
            SELECT cluster, axis, floor(sum(point[axis]) / count(*))::BIGINT AS mean
            FROM ({NEAREST_CENTROIDS_SQL}), range(1, 65) axes(axis) GROUP BY ALL
        ) GROUP BY cluster
    ) USING (cluster)
"""

EMBEDDING_CLUSTERS_SQL = f"""
    WITH points AS MATERIALIZED (FROM ({GRID_POINTS_SQL}) WHERE len(point) = 64),
    seeds AS MATERIALIZED (
        SELECT (row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1)::INTEGER AS cluster, point AS centroid
        FROM points QUALIFY cluster < 16
    ),
    once AS MATERIALIZED ({MOVED_CENTROIDS_SQL.format(centroids="seeds")}),
    twice AS MATERIALIZED ({MOVED_CENTROIDS_SQL.format(centroids="once")}),
    thrice AS MATERIALIZED ({MOVED_CENTROIDS_SQL.format(centroids="twice")})
    SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
        (sum(distance) OVER ())::BIGINT AS inertia, sha256(array_to_string(centroid, ',')) AS centroid_sha256
    FROM ({NEAREST_CENTROIDS_SQL.format(centroids="thrice")})
"""


SECRET_COUNTS_SQL = r"""
    SELECT doc_id,
        len([value FOR value IN regexp_extract_all(
            body, '(?i)(password|passwd|secret|token|api_?key)["'']?\x20*[:=]\x20*["'']?([A-Za-z0-9+/_.=-]+)', 2
        ) IF length(value) >= 6]) AS n_assign,
        len([value FOR value IN regexp_extract_all(body, 'AKIA[A-Z0-9]+') IF length(value) >= 20]) AS n_access,
        len([value FOR value IN regexp_extract_all(body, '[0-9a-f]+') IF length(value) >= 24]) AS n_hex
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
"""
