"""Connected components for similarity graphs, whose edges form dense clusters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketloop.llm.steps import materialize_with_metrics
from marketloop.operators.components import find_component_roots

# Approximate number of edges that a task holds in memory at a time.
LINKS_PER_CONTRACTION = 1_000_000


def find_connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the smallest id in its component.

    Each partition's edges are first contracted locally to stars with the same connectivity. That leaves the
    distributed star steps with far fewer edges and shorter paths, so they need fewer iterations.
    """
    links, metrics = materialize_with_metrics(links.toDF("node", "root"))
    if not metrics["rows"]:
        return links
    coalesced = links.coalesce(-(-metrics["rows"] // LINKS_PER_CONTRACTION))
    return find_component_roots(
        coalesced.mapInArrow(_contract_batches, "node long, root long")
    )


def contract_to_stars(links: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node to the smallest node connected to it in this batch, using tree hooking and pointer jumping."""
    nodes, endpoints = np.unique(
        np.stack([column.to_numpy() for column in links.columns]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(0), endpoints.min(0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return pa.record_batch({"node": nodes, "root": nodes[roots]})


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= LINKS_PER_CONTRACTION:
            yield contract_to_stars(pa.concat_batches(pending))
            pending = []
    if pending:
        yield contract_to_stars(pa.concat_batches(pending))
