"""Executor-side numerical routines for the nearest-neighbour search."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise, product, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketloop.llm.arrays import find_run_boundaries, rebatch_by_key

TREE_DEPTH = 40
EDGES_PER_BATCH = 100_000
VECTORS_PER_PRODUCT = 2048

# Sentinel below any valid cosine similarity.
NO_SIMILARITY = -2.0


def iter_unit_vectors(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices and L2-normalised float64 matrix."""
    lengths = pc.list_value_length(vectors).to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        matrix = (
            vectors.take(rows)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, length)
        )
        matrix /= np.abs(matrix).max(1, keepdims=True)
        yield rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def paired_cosines(first: pa.Array, second: pa.Array) -> pa.Array:
    """Return the cosine similarity of each pair of equal-length vectors, or ``NO_SIMILARITY`` where undefined."""
    cosines = np.empty(len(first))
    for (rows, first_units), (_, second_units) in zip(
        iter_unit_vectors(first), iter_unit_vectors(second)
    ):
        cosines[rows] = (first_units * second_units).sum(1)
    return pa.array(np.nan_to_num(cosines, nan=NO_SIMILARITY))


def compute_hyperplane_bits(
    unit_vectors: np.ndarray, trees: int, seed: int
) -> np.ndarray:
    """Return a signature for each vector and tree, with one bit per random hyperplane.

    The hyperplanes pass through the origin, so only a vector's direction matters.
    """
    rng = np.random.default_rng(seed)
    bits = 1 << np.arange(TREE_DEPTH)
    return np.column_stack(
        [
            (unit_vectors @ rng.normal(size=(unit_vectors.shape[1], TREE_DEPTH)) > 0)
            @ bits
            for _ in range(trees)
        ]
    )


def plane_sides(
    trees: int, seed: int, arrays: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    """Apply :func:`compute_hyperplane_bits` to batches of vectors with mixed dimensions."""
    for vectors in arrays:
        signatures = np.zeros((len(vectors), trees), np.int64)
        for rows, unit_vectors in iter_unit_vectors(vectors):
            signatures[rows] = compute_hyperplane_bits(unit_vectors, trees, seed)
        yield pa.ListArray.from_arrays(
            trees * np.arange(len(vectors) + 1), signatures.ravel()
        )


def proposals(
    threshold: float,
    neighbours: int,
    first_links: int | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield candidate edges for each node within its comparison group (``meeting``).

    Includes links at or above ``threshold``, limited to either endpoint's top ``first_links`` if set, plus the
    node's nearest ``neighbours`` that exceed its similarity cutoff (``bar``).
    """
    edges, buffered = [], 0
    for nodes, cutoffs, cosines in _iter_group_similarities(batches):
        link_mask = cosines >= threshold
        if first_links and len(nodes) > first_links:
            top_k_mask = (
                cosines >= np.partition(cosines, -first_links)[:, -first_links, None]
            )
            link_mask &= top_k_mask | top_k_mask.T
        if len(nodes) > neighbours:
            cutoffs = np.maximum(
                cutoffs, np.partition(cosines, -neighbours - 1)[:, -neighbours - 1]
            )
        src, dst = np.nonzero(link_mask | (cosines > cutoffs[:, None]))
        edges.append((nodes[src], nodes[dst], cosines[src, dst]))
        if (buffered := buffered + len(src) + 1) >= EDGES_PER_BATCH:
            yield _build_edge_batch(edges)
            edges, buffered = [], 0
    if edges:
        yield _build_edge_batch(edges)


def link_counts(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each node in a tile, count the linked nodes in the ``opposite`` partition and sum their ``copies``."""
    for batch in rebatch_by_key(batches, "meeting"):
        columns = batch.select(
            ["meeting", "node", "part", "opposite", "copies"]
        ).columns
        for rows, unit_vectors in iter_unit_vectors(batch["vector"]):
            group_ids, nodes, parts, opposite_parts, copies = (
                column.to_numpy()[rows] for column in columns
            )
            links, linked_copies = np.zeros((2, len(rows)), np.int64)
            for tile in starmap(slice, pairwise(find_run_boundaries(group_ids))):
                linked = (unit_vectors[tile] @ unit_vectors[tile].T >= threshold) & (
                    opposite_parts[tile, None] == parts[tile]
                )
                np.fill_diagonal(linked, False)
                links[tile], linked_copies[tile] = linked.sum(1), linked @ copies[tile]
            yield pa.record_batch(
                {"node": nodes, "links": links, "linked_copies": linked_copies}
            )


def true_links(
    probes: pa.Table, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each probe's links to this task's nodes by brute force."""
    probes_by_block = {
        block: (rows, unit_vectors)
        for block, rows, unit_vectors in _blocks(probes.to_batches()[0])
    }
    probe_ids = probes["node"].to_numpy()
    counts = np.zeros(len(probes), np.int64)
    for input_batch in batches:
        batch = input_batch.filter(pc.is_in(input_batch["block"], probes["block"]))
        for block, rows, unit_vectors in _blocks(batch):
            (probe_rows, probe_vectors), nodes = (
                probes_by_block[block],
                batch["node"].to_numpy()[rows],
            )
            for left, right in product(
                _chunk_slices(len(probe_rows)), _chunk_slices(len(rows))
            ):
                linked = (probe_vectors[left] @ unit_vectors[right].T >= threshold) & (
                    probe_ids[probe_rows[left], None] != nodes[right]
                )
                counts[probe_rows[left]] += linked.sum(1)
    yield pa.record_batch({"node": probe_ids[counts > 0], "links": counts[counts > 0]})


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the id, row indices and unit vectors of each block in the batch."""
    for rows, unit_vectors in iter_unit_vectors(batch["vector"]):
        blocks = batch["block"].to_numpy()[rows]
        order = np.argsort(blocks)
        for indices in np.split(order, find_run_boundaries(blocks[order])[1:-1]):
            yield int(blocks[indices[0]]), rows[indices], unit_vectors[indices]


def _chunk_slices(count: int) -> list[slice]:
    return [
        slice(start, start + VECTORS_PER_PRODUCT)
        for start in range(0, count, VECTORS_PER_PRODUCT)
    ]


def _build_edge_batch(edges: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    return pa.record_batch(
        list(map(np.concatenate, zip(*edges))), ["node", "other", "cosine"]
    )


def _iter_group_similarities(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the nodes, similarity cutoffs and cosine matrix of each comparison group.

    Pairs with the same ``core`` are masked out, as are pairs with the same ``part`` if the group spans two partitions.
    """
    for batch in rebatch_by_key(batches, "meeting"):
        columns = *batch.select(["meeting", "node", "part", "core"]).columns, batch[
            "bar"
        ].fill_null(NO_SIMILARITY)
        for rows, unit_vectors in iter_unit_vectors(batch["vector"]):
            group_ids, nodes, parts, cores, cutoffs = (
                column.to_numpy()[rows] for column in columns
            )
            for start, stop in pairwise(find_run_boundaries(group_ids).tolist()):
                vectors = unit_vectors[start:stop]
                part = parts[start:stop]
                core = cores[start:stop]
                cosines = vectors @ vectors.T
                same_part = part[:, None] == part
                same_core = core[:, None] == core
                cosines[same_core if same_part.all() else same_core | same_part] = (
                    NO_SIMILARITY
                )
                yield nodes[start:stop], cutoffs[start:stop], cosines
