"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from marketloop.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketloop-"))
    return sc.getCheckpointDir()


@cache
def _get_application_folder(application_id: str, parent: str) -> str:
    return files.create_session_folder(
        SparkSession.active(), parent, f"marketloop-{application_id}"
    )


def _get_current_folder(spark: SparkSession) -> str:
    return _scope.get() or _get_application_folder(
        spark.sparkContext.applicationId, get_checkpoint_dir(spark)
    )


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application or enclosing scope ends."""
    return files.unique_folder_path(_get_current_folder(spark), label)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created in this context on exit, so that it does not accumulate in long-running jobs."""
    with files.temporary_folder(spark, _get_current_folder(spark), "scope") as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and return a DataFrame that reads it back.

    This truncates the lineage and freezes any partition-dependent values. The Parquet copy also gives the
    optimizer accurate size statistics and enables column pruning in later steps.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, "step")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and also return named aggregate metrics observed in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized_df, observation.get
