"""Estimate the recall of a neighbour search from a bounded sample, using a single scan of the vectors.

Ground-truth links for the sampled nodes (probes) are counted by brute force. When links are rare, the sample contains
too few of them to reveal misses. Each probe is then also given a synthetic neighbour exactly at the threshold, the
hardest kind of pair to find, and the audit counts how many of these pairs would share a leaf in the search's trees.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from marketloop.llm.vector_tasks import (
    TREE_DEPTH,
    compute_hyperplane_bits,
    true_links,
    iter_unit_vectors,
)


@dataclass(frozen=True)
class RecallAudit:
    """Ground-truth link counts for the linked probes in two samples: ``all_nodes`` and nodes ``outside`` the cores.

    ``free`` holds every probe of the non-core sample with its ``vector`` and its block's ``depth`` and ``trees``.
    """

    all_nodes: dict[int, int]
    outside: dict[int, int]
    free: pa.Table

    @classmethod
    def draw(
        cls,
        nodes: DataFrame,
        cores: DataFrame,
        forests: DataFrame,
        threshold: float,
        sample_size: int,
    ) -> RecallAudit:
        """Draw two samples of ``sample_size`` nodes, so that a core's many links cannot mask misses elsewhere."""
        overall_sample, non_core_sample = (
            population.orderBy(xxhash64("node"))
            .limit(sample_size)
            .join(forests, "block")
            .toArrow()
            for population in (nodes, nodes.join(cores, "node", "left_anti"))
        )
        combined = pa.concat_tables(
            [
                sample.select(["node", "block", "vector"])
                for sample in (overall_sample, non_core_sample)
            ]
        )
        probes = combined.take(
            np.unique(combined["node"].to_numpy(), return_index=True)[1]
        ).combine_chunks()
        partial_counts = nodes.mapInArrow(
            partial(true_links, probes, threshold), "node long, links long"
        )
        link_counts = dict(partial_counts.groupBy("node").sum("links").collect())
        counts_per_sample = (
            {
                node: link_counts[node]
                for node in sample["node"].to_pylist()
                if node in link_counts
            }
            for sample in (overall_sample, non_core_sample)
        )
        return cls(*counts_per_sample, non_core_sample)

    def recall(self, pairs: DataFrame, cores: DataFrame) -> float:
        """Return the minimum of the per-link (micro) and per-probe (macro) recall across both samples."""
        if not (probes := self.all_nodes | self.outside):
            return 1.0
        links = cores.select("node", "links").union(pairs.selectExpr("node", "1L"))
        found_counts = dict(
            links.filter(f"node IN ({', '.join(map(str, probes))})")
            .groupBy("node")
            .sum("links")
            .collect()
        )
        recalls = []
        for expected in filter(None, (self.all_nodes, self.outside)):
            true_counts = np.array(list(expected.values()))
            hits = np.minimum(
                [found_counts.get(node, 0) for node in expected], true_counts
            )
            recalls += [(hits / true_counts).mean(), hits.sum() / true_counts.sum()]
        return float(min(recalls))

    def planted_recall(self, threshold: float, attempts: int) -> tuple[float, float]:
        """Return the fraction of synthetic pairs that share a leaf in any attempt, and its standard error."""
        rng = np.random.default_rng([1, 0, 1])
        shares_leaf = np.zeros(len(self.free), bool)
        for row_indices, unit_vectors in iter_unit_vectors(
            self.free["vector"].combine_chunks()
        ):
            orthogonal = rng.normal(size=unit_vectors.shape)
            orthogonal -= (orthogonal * unit_vectors).sum(
                1, keepdims=True
            ) * unit_vectors
            orthogonal /= np.maximum(
                np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-300
            )
            synthetic_vectors = (
                threshold * unit_vectors + math.sqrt(1 - threshold**2) * orthogonal
            )
            depths, tree_counts = (
                self.free[name].to_numpy()[row_indices, None]
                for name in ("depth", "trees")
            )
            for attempt in range(attempts):
                max_trees = int(tree_counts.max()) << attempt
                differing_bits = (
                    compute_hyperplane_bits(unit_vectors, max_trees, attempt)
                    ^ compute_hyperplane_bits(synthetic_vectors, max_trees, attempt)
                ) >> TREE_DEPTH - depths
                shares_leaf[row_indices] |= (
                    (differing_bits == 0)
                    & (np.arange(max_trees) < tree_counts << attempt)
                ).any(1)
        return (
            (
                float(shares_leaf.mean()),
                float(shares_leaf.std() / math.sqrt(len(shares_leaf))),
            )
            if len(shares_leaf)
            else (1.0, 0.0)
        )
