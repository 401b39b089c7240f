"""Helpers for reading file streams and starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketloop import schemas
from marketloop.sources.scratch import scratch_scope
from marketloop.sources.store import Store


def read_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory, oldest first, using the declared schema of ``table_name``."""
    reader = spark.readStream.schema(schemas.SCHEMAS_BY_TABLE[table_name])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def get_checkpoint_location(store: Store, job_name: str) -> str:
    """Return the checkpoint directory for a job."""
    return f"{store.folder}/_progress/{job_name}"


def create_stream_writer(
    stream_df: DataFrame, store: Store, job_name: str, every: str | None
) -> DataStreamWriter:
    """Create a stream writer that checkpoints inside the store, alongside its output tables.

    ``every`` is the trigger interval, such as ``"1 minute"``. If set, the query runs until stopped. Otherwise
    it processes all available data and stops, and the next run resumes from the checkpoint.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return stream_df.writeStream.option(
        "checkpointLocation", get_checkpoint_location(store, job_name)
    ).trigger(**trigger)


def start_foreach_batch(
    stream_df: DataFrame,
    store: Store,
    job_name: str,
    process_batch: Callable[[DataFrame, int], object],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its ID.

    Spark replays uncommitted batches, so ``process_batch`` must be idempotent.
    """

    def process_in_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            process_batch(batch_df, batch_id)

    return (
        create_stream_writer(stream_df, store, job_name, every)
        .outputMode(output_mode)
        .foreachBatch(process_in_scope)
        .start()
    )
