"""Persist whitening models and centroids in tables, so that later batches use the same vector space and clusters.

Refitting on different vectors would rotate the components and renumber the clusters. Models are published atomically,
so readers see either the previous or the new version in full, and all values round-trip exactly. The size of both
model types is bounded by the operators that fit them.
"""

from __future__ import annotations

import numpy as np

from marketloop.llm.whitening import WhiteningModel
from marketloop.sources.datasets import create_local_df
from marketloop.sources.store import Table


def save_whitening(model: WhiteningModel, table: Table) -> None:
    """Overwrite the table with the model, one row per component. Models with no components are also supported."""
    metadata = {
        name: value.tolist() if isinstance(value, np.ndarray) else value
        for name, value in vars(model).items()
    }
    del metadata["components"]
    _save_matrix(table, "whitening", model.components, "double", metadata)


def load_whitening(table: Table) -> WhiteningModel:
    """Load the latest model written by :func:`save_whitening`."""
    components, metadata = _load_matrix(table, "whitening", float)
    arrays = {name: np.array(metadata[name], float) for name in ("mean", "variances")}
    return WhiteningModel(
        **{
            **metadata,
            **arrays,
            "sums": tuple(metadata["sums"]),
            "components": components,
        }
    )


def save_centroids(centroids: np.ndarray, table: Table) -> None:
    """Overwrite the table with the centroids, one row per cluster, with the cluster id in ``number``."""
    _save_matrix(table, "centroids", centroids, "long", {})


def load_centroids(table: Table) -> np.ndarray:
    """Load the latest centroids written by :func:`save_centroids`."""
    return _load_matrix(table, "centroids", np.int64)[0]


def _save_matrix(
    table: Table, model_type: str, matrix: np.ndarray, element_type: str, metadata: dict
) -> None:
    df = create_local_df(
        table.spark,
        enumerate(matrix.tolist()),
        f"number int, vector array<{element_type}>",
    )
    table.replace(df.coalesce(1), {model_type: metadata, "shape": matrix.shape})


def _load_matrix(table: Table, model_type: str, dtype: type) -> tuple[np.ndarray, dict]:
    version = table.version()
    if model_type not in version.notes:
        raise FileNotFoundError(f"{table.folder} holds no {model_type}")
    vectors = (
        table.read(list(version.parts))
        .toArrow()
        .sort_by("number")["vector"]
        .combine_chunks()
    )
    return (
        vectors.flatten().to_numpy().astype(dtype).reshape(version.notes["shape"]),
        version.notes[model_type],
    )
