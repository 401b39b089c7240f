"""Ingest delivered files into the raw zone."""

from __future__ import annotations

import shutil
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from marketloop.sources import files
from marketloop.sources.csv_files import read_csv
from marketloop.sources.datasets import create_local_df
from marketloop.sources.scratch import materialize
from marketloop.sources.store import count_rows_by_table

COPY_BLOCK_BYTES = 4 << 20
TASKS_PER_CORE = 4


def land_files(spark: SparkSession, drop_folder: str, landing_folder: str) -> DataFrame:
    """Copy every ``*.csv`` file byte for byte and return a manifest of ``file_name`` and ``bytes``.

    Executors stream the files in blocks, so file size is not limited by memory. Each copy is written to a temporary
    path and then renamed, replacing any older copy, so a failed or retried task never publishes a partial file.
    """
    source_fs, source_dir = files.resolve_arrow_path(spark, drop_folder)
    target_fs, target_dir = files.resolve_arrow_path(spark, landing_folder)
    if source_fs.get_file_info(source_dir).type != fs.FileType.Directory:
        raise FileNotFoundError(f"The drop folder {drop_folder} does not exist")
    target_fs.create_dir(target_dir)

    def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["file_name"].to_pylist():
                temp_path = f"{target_dir}/.{uuid.uuid4().hex}.draft"
                with source_fs.open_input_stream(
                    f"{source_dir}/{name}"
                ) as src, target_fs.open_output_stream(temp_path) as dst:
                    shutil.copyfileobj(src, dst, COPY_BLOCK_BYTES)
                    size = dst.tell()
                target_fs.move(temp_path, f"{target_dir}/{name}")
                yield pa.record_batch({"file_name": [name], "bytes": [size]})

    listing = source_fs.get_file_info(fs.FileSelector(source_dir))
    file_names = [
        (entry.base_name,)
        for entry in listing
        if entry.is_file and entry.base_name.endswith(".csv")
    ]
    num_partitions = max(
        1, min(len(file_names), TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    )
    files_df = create_local_df(spark, file_names, "file_name string").repartition(
        num_partitions
    )
    return materialize(
        files_df.mapInArrow(copy_files, "file_name string, bytes bigint")
    )


def build_landing_report(
    manifest_df: DataFrame, landing_folder: str, datasets: Sequence[str]
) -> DataFrame:
    """Return the file count, total bytes and landed row count for each dataset, matching files by name prefix."""
    dataset = coalesce(
        *(when(col("file_name").startswith(name), name) for name in datasets)
    )
    file_stats_df = manifest_df.groupBy(dataset.alias("dataset")).agg(
        count("*").alias("file_count"), F.sum("bytes").alias("total_bytes")
    )
    row_counts_df = count_rows_by_table(
        {
            name: read_csv(manifest_df.sparkSession, landing_folder, name)
            for name in datasets
        }
    )
    return file_stats_df.join(
        row_counts_df.withColumnRenamed("table_name", "dataset"), "dataset"
    )
