"""Read a folder of Markdown files as documents."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from contextlib import suppress
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_substr,
    substr,
    substring_index,
    timestamp_millis,
)

from marketloop.functions.text import stable_id, strip
from marketloop.sources import files
from marketloop.sources.datasets import create_local_df

# (?d) makes the line feed the only line terminator.
HEADING_PATTERN = r"(?md)^# .*"

# Columns used to detect that a file has changed without reading its content.
FILE_METADATA_COLUMNS = ("metadata_storage_path", "file_bytes", "modified_at")

LISTING_SCHEMA = "path string, size long, millis long"

# Maximum number of tasks that list a mounted folder. Each scans all names but stats only the files in its own shard.
MAX_LISTING_TASKS = 32

# Output batch sizes: the number of entries when listing, and the approximate content bytes when reading.
BATCH_FILES, BATCH_BYTES = 10_000, 4 << 20

# Spark packs as few as 32 small files into a split. Coalesce this many splits per task to reduce driver overhead.
SPLITS_PER_TASK = 64


def list_markdown(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``file_name``, ``id`` and ``FILE_METADATA_COLUMNS`` of every non-empty ``*.md`` file without opening it.

    Folders on a mounted file system are listed on executors. Others are listed by Spark, which holds the listing on the driver.
    """
    if _is_mounted(spark, folder):
        return _add_document_ids(_list_files_distributed(spark, folder))
    return (
        _read_visible_files(spark, folder)
        .drop("content")
        .unionByName(_add_document_ids(_hidden(spark, folder)))
    )


def read_markdown(spark: SparkSession, folder: str) -> DataFrame:
    """Read one document per non-empty ``*.md`` file, using its first top-level heading or its file name as the title.

    The id is derived from the file name, so it is stable when the folder is reread or moved. The documents
    also include the shop corpus columns, so both sources can be filtered and used in prompts in the same way.
    """
    if _is_mounted(spark, folder):
        return read_listed_documents(
            list_markdown(spark, folder).repartition(
                spark.sparkContext.defaultParallelism
            ),
            folder,
        )
    documents_df = _documents(_read_visible_files(spark, folder))
    hidden_df = _hidden(spark, folder)
    if hidden_df.isEmpty():
        return documents_df
    return documents_df.union(
        read_listed_documents(
            _add_document_ids(hidden_df).repartition(
                spark.sparkContext.defaultParallelism
            ),
            folder,
        )
    )


def read_listed_documents(listing_df: DataFrame, folder: str) -> DataFrame:
    """Read the documents for the given :func:`list_markdown` rows, skipping files deleted or emptied since the listing."""
    filesystem, directory = files.resolve_arrow_path(listing_df.sparkSession, folder)

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices, contents, buffered_bytes = [], [], 0
            for index, name in enumerate(batch["file_name"].to_pylist()):
                file_info = filesystem.get_file_info(f"{directory}/{name}")
                if file_info.is_file and file_info.size:
                    with filesystem.open_input_file(file_info.path) as source:
                        contents.append(source.read())
                    indices.append(index)
                    buffered_bytes += file_info.size
                if indices and (
                    buffered_bytes >= BATCH_BYTES or index == len(batch) - 1
                ):
                    yield batch.take(indices).append_column(
                        "content", pa.array(contents)
                    )
                    indices, contents, buffered_bytes = [], [], 0

    return _documents(
        listing_df.mapInArrow(
            read_contents,
            listing_df.withColumn("content", lit(None).cast("binary")).schema,
        )
    )


def _is_mounted(spark: SparkSession, folder: str) -> bool:
    scheme, _, path = files.qualify_path(spark, folder).partition(":")
    return scheme == "file" and os.path.isdir(path)


def _list_files_distributed(spark: SparkSession, folder: str) -> DataFrame:
    location = files.qualify_path(spark, folder)
    num_shards = min(spark.sparkContext.defaultParallelism, MAX_LISTING_TASKS)

    def scan_shard(shard: int) -> Iterator[dict]:
        with os.scandir(location.removeprefix("file:").encode()) as entries:
            for entry in entries:
                if (
                    zlib.crc32(entry.name) % num_shards == shard
                    and entry.name.endswith(b".md")
                    and entry.is_file()
                ):
                    with suppress(FileNotFoundError):
                        stat, path = (
                            entry.stat(),
                            f"file:{entry.path.decode(errors='replace')}",
                        )
                        yield {
                            "path": path,
                            "size": stat.st_size,
                            "millis": stat.st_mtime_ns // 1_000_000,
                        }

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for shard in batch["id"].to_pylist()
            for row in scan_shard(shard)
        )
        while chunk := list(islice(rows, BATCH_FILES)):
            yield pa.RecordBatch.from_pylist(chunk)

    return _to_file_metadata(
        spark.range(0, num_shards, 1, num_shards).mapInArrow(
            list_partition, LISTING_SCHEMA
        )
    )


def _read_visible_files(spark: SparkSession, folder: str) -> DataFrame:
    raw_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.md")
        .load(files.escape_glob(folder))
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        raw_df.rdd.getNumPartitions() // SPLITS_PER_TASK,
    )
    files_df = raw_df.select("path", "length", "modificationTime", "content").toDF(
        *FILE_METADATA_COLUMNS, "content"
    )
    return _add_document_ids(files_df.coalesce(num_partitions))


def _hidden(spark: SparkSession, folder: str) -> DataFrame:
    """Return metadata for files starting with an underscore or dot, such as ``_index.md``, which Spark's readers skip."""
    hidden_files = files.list_files(spark, f"{files.escape_glob(folder)}/[_.]*.md")
    return _to_file_metadata(create_local_df(spark, hidden_files, LISTING_SCHEMA))


def _to_file_metadata(listing_df: DataFrame) -> DataFrame:
    return listing_df.select("path", "size", timestamp_millis("millis")).toDF(
        *FILE_METADATA_COLUMNS
    )


def _add_document_ids(files_df: DataFrame) -> DataFrame:
    file_name = substring_index("metadata_storage_path", "/", -1)
    return files_df.filter("file_bytes > 0").withColumns(
        {"file_name": file_name, "id": stable_id(file_name)}
    )


def _documents(files_df: DataFrame) -> DataFrame:
    content = col("content").cast("string")
    heading = substr(regexp_substr(content, lit(HEADING_PATTERN)), lit(3))
    return files_df.select(
        "file_name",
        "id",
        coalesce(strip(heading), "file_name").alias("title"),
        content.alias("content"),
        *FILE_METADATA_COLUMNS,
        lit("file").alias("doc_type"),
        lit("file").alias("category"),
        lit(0.0).alias("score"),
        col("file_name").alias("source_file"),
    )
