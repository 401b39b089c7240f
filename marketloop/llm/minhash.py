"""Near-duplicate document detection with min-max hashing, verifying every candidate pair on the full shingle sets.

Each permutation yields two signature values: the minimum and maximum permuted shingle. Each value matches between
two sets with probability equal to their Jaccard similarity, so this needs half as many permutations as MinHash and
has lower variance (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013). The steps are:

1. Deduplicate documents with identical shingle sets, and split signatures into LSH bands that hash to buckets.
2. Compare each bucket member with only the bucket's minimum id, which resolves groups of duplicates in linear time.
3. Where a bucket's other members still span several components, use an exact prefix filter to find the pairs
   that could link them. Buckets are never capped or expanded into all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, first, when

from marketloop.llm.arrays import (
    extend_fingerprints,
    hash_words,
    lengths_to_offsets,
    find_run_boundaries,
    rebatch_by_size,
    split_words,
)
from marketloop.llm.contraction import find_connected_components
from marketloop.llm.set_overlap import merge_similar_components, similar_pairs
from marketloop.llm.steps import (
    prepare_id_lookup,
    materialize_with_metrics,
    deduplicate_by_key,
    stored,
)
from marketloop.operators.joins import lookup_join

CHUNK_BYTES = 4 << 20
SHINGLES_PER_PASS = 1024


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    min_percent: int = 80,
    bands: int = 40,
    band_rows: int = 6,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` (its component's minimum id) and ``kept``.

    Texts are split on ASCII whitespace, with A-Z lower-cased. A document's shingle set holds its distinct n-grams of
    ``shingle_words`` words as 64-bit fingerprints; a shorter text is a single shingle. Documents are linked if their
    Jaccard similarity is at least ``min_percent`` percent. With the default bands, the false negative rate is 5e-6
    for a pair at exactly 80 percent and 6e-9 for a pair at 85 percent.

    Null and blank texts have an empty set and no links. Rows with a null id have no links or component and are kept.
    For duplicate ids, the row with the maximum text is used. Other columns are ignored, and empty input produces
    empty output. Each text and its shingles must fit in a single task's memory.
    """
    if (
        shingle_words < 1
        or not 0 < min_percent <= 100
        or bands < 2
        or bands % 2
        or band_rows < 1
    ):
        raise ValueError(
            "Sizes must be positive, min_percent at most 100, and the number of bands even"
        )
    texts = deduplicate_by_key(
        docs.select(col("doc_id").cast("long"), "text"), "doc_id", col("text")
    )
    sketch_fn = partial(
        _sketches, shingle_words, generate_permutations(bands * band_rows // 2), bands
    )
    sketches = stored(
        texts.mapInArrow(
            sketch_fn,
            "doc_id long, n_shingles long, digest binary, buckets array<long>",
        )
    )
    is_linkable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    by_digest = sketches.filter(is_linkable).groupBy("digest")
    distinct = stored(
        by_digest.agg(F.min("doc_id").alias("node"), first("buckets").alias("buckets"))
    )

    members = _get_bucket_members(distinct)
    candidate_ids = prepare_id_lookup(
        members.select(explode(array("node", "other")).alias("doc_id")).distinct()
    )
    candidate_docs = texts.join(candidate_ids, "doc_id", "left_semi")
    shingle_sets = stored(
        candidate_docs.mapInArrow(
            partial(_build_shingle_batches, shingle_words),
            "node long, items array<long>",
        )
    )
    roots = find_connected_components(
        similar_pairs(
            members.select("node", "other").distinct(), shingle_sets, min_percent
        )
    )
    roots = _merge_remaining_links(roots, members, shingle_sets, min_percent)

    components = distinct.join(roots, "node", "left").select(
        "digest", coalesce("root", "node").alias("root")
    )
    component_id = when(is_linkable, col("root")).otherwise(col("doc_id"))
    return sketches.join(components, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps (one per component), with all their columns."""
    docs = deduplicate_by_key(docs, "doc_id", col("text"))
    duplicate_ids = prepare_id_lookup(
        find_near_duplicates(docs, **options).filter("NOT kept").select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def generate_permutations(count: int, seed: int = 0) -> np.ndarray:
    """Return a column vector of random odd multipliers, each defining a permutation of the 32-bit integers."""
    return np.random.default_rng(seed).integers(
        1 << 32, size=(count, 1), dtype=np.uint32
    ) | np.uint32(1)


def compute_signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the set's minimum hash under each permutation, followed by its maximum hash under each."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    min_hashes = np.full(len(multipliers), 0xFFFFFFFF, np.uint32)
    max_hashes = np.zeros(len(multipliers), np.uint32)
    for start in range(0, len(values), SHINGLES_PER_PASS):
        permuted = multipliers * values[start : start + SHINGLES_PER_PASS]
        min_hashes = np.minimum(min_hashes, permuted.min(1))
        max_hashes = np.maximum(max_hashes, permuted.max(1))
    return np.concatenate([min_hashes, max_hashes])


def iter_shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted fingerprints."""
    words = split_words(pc.ascii_lower(texts))
    fingerprints = hash_words(words.vocabulary)[words.indexes]
    ngrams_by_length = [fingerprints[:0], fingerprints]
    for length in range(1, size):
        ngrams_by_length.append(
            extend_fingerprints(ngrams_by_length[-1][:-1], fingerprints[length:])
        )
    for start, stop in pairwise(words.offsets.tolist()):
        length = min(size, stop - start)
        shingles = np.sort(ngrams_by_length[length][start : stop - length + 1])
        yield shingles[find_run_boundaries(shingles)[:-1]]


def _sketches(
    size: int, multipliers: np.ndarray, bands: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each set's size, digest and LSH buckets. A band's values use different permutations, so are independent."""
    for batch in rebatch_by_size(batches, "text", CHUNK_BYTES):
        shingle_sets = list(iter_shingle_sets(batch["text"], size))
        banded = np.stack(
            [compute_signature(shingles, multipliers) for shingles in shingle_sets]
        ).reshape(len(shingle_sets) * bands, -1)
        buckets = np.tile(np.arange(bands, dtype=np.uint64), len(shingle_sets))
        for values in banded.T:
            buckets = extend_fingerprints(buckets, values)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": list(map(len, shingle_sets)),
                "digest": list(map(xxhash.xxh3_128_digest, shingle_sets)),
                "buckets": pa.ListArray.from_arrays(
                    bands * np.arange(len(shingle_sets) + 1), buckets.view(np.int64)
                ),
            }
        )


def _build_shingle_batches(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text", CHUNK_BYTES):
        shingle_sets = list(iter_shingle_sets(batch["text"], size))
        items = pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, shingle_sets))),
            np.concatenate(shingle_sets).view(np.int64),
        )
        yield pa.record_batch({"node": batch["doc_id"], "items": items})


def _get_bucket_members(distinct: DataFrame) -> DataFrame:
    """Pair each ``node`` in a ``bucket`` with the bucket's minimum node as ``other``, excluding self-pairs."""
    entries = distinct.select("node", explode("buckets").alias("bucket"))
    bucket_stats = entries.groupBy("bucket").agg(
        F.min("node").alias("other"), F.count("*").alias("members")
    )
    shared_buckets = bucket_stats.filter("members > 1").drop("members")
    return stored(
        lookup_join(entries, shared_buckets, "bucket").filter("node <> other")
    )


def _merge_remaining_links(
    roots: DataFrame, members: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Merge components that are linked through bucket members other than the bucket's minimum node."""
    member_roots = members.join(roots, "node", "left").select(
        "bucket", "node", coalesce("root", "node").alias("root")
    )
    mixed_buckets = (
        member_roots.groupBy("bucket")
        .agg((F.min("root") < F.max("root")).alias("mixed"))
        .filter("mixed")
    )
    unresolved, metrics = materialize_with_metrics(
        lookup_join(member_roots, mixed_buckets, "bucket")
        .select("node", "root")
        .distinct()
    )
    return (
        merge_similar_components(
            roots, shingle_sets.join(unresolved, "node"), min_percent
        )
        if metrics["rows"]
        else roots
    )
