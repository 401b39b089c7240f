"""Repartitioning helpers that increase parallelism for work that is expensive relative to its input size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from marketloop.sources import files

# Below this input size, a shuffle costs more than it saves.
TINY_INPUT_BYTES = 256 << 10

# At or above this many bytes per core, Spark's default input splits already use every core.
SUFFICIENT_BYTES_PER_CORE = 16 << 20


def repartition_small_input(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if the input files are too few and too small to use every core.

    Spark sizes tasks by bytes, so a few megabytes of compressed text become a single task, however long it takes
    to tokenise or search them. Larger inputs are returned unchanged, so this adds no shuffle at scale.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    input_files = [] if df.isStreaming else df._jdf.inputFiles()
    if len(input_files) >= num_cores:
        return df
    total_bytes = sum(files.size(spark, uri) for uri in input_files)
    return (
        df.repartition(num_cores, key)
        if TINY_INPUT_BYTES < total_bytes < num_cores * SUFFICIENT_BYTES_PER_CORE
        else df
    )


def repartition_large_input(
    df: DataFrame, key: str, estimated_partitions: float
) -> DataFrame:
    """Repartition by ``key`` if ``estimated_partitions`` (input size over the per-task memory budget) exceeds 1."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(max(math.ceil(estimated_partitions), num_cores), key)
        if estimated_partitions > 1
        else df
    )
