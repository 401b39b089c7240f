"""Tests for connected components by batched edge contraction, compared with a set-merging reference."""

import random

from marketloop.llm import contraction
from marketloop.sources.datasets import create_local_df
from tests.llm.corpus import reference_connected_components
from tests.support import rows


def test_components_span_edge_batches(spark, monkeypatch):
    monkeypatch.setattr(contraction, "LINKS_PER_CONTRACTION", 100)
    rng, nodes = random.Random(1), range(-300, 300)
    edges = [tuple(rng.choices(nodes, k=2)) for _ in range(330)] + [(7, 7)]
    expected = [
        (node, root)
        for node, root in reference_connected_components(nodes, edges).items()
        if node != root
    ]
    assert (
        rows(
            contraction.find_connected_components(
                create_local_df(spark, edges, "a long, b long")
            )
        )
        == expected
    )
