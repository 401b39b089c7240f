"""Incrementally sync a document table with a folder of Markdown files.

Each stored document records its file's size and modification time. A run lists the folder, compares the listing
with those columns, and reads only new or changed files. Upserts and deletes are committed atomically, so the
recorded file metadata stays consistent with the documents even if a run is interrupted.
"""

from __future__ import annotations

import time
from typing import NamedTuple

from pyspark.sql.functions import col, count_if, expr, struct, when

from marketloop.plans.indexing import FILE_DOCUMENTS_TABLE, get_corpus_table
from marketloop.sources.markdown import (
    FILE_METADATA_COLUMNS,
    list_markdown,
    read_listed_documents,
)
from marketloop.sources.scratch import materialize_with_metrics
from marketloop.sources.store import Store

# Target bytes read per task, and the estimated cost of opening a file, in bytes.
BYTES_PER_TASK = 128 << 20
BYTES_PER_OPENING = 64 << 10


class FolderRefreshResult(NamedTuple):
    """Counts for one refresh. Empty files produce no document and are not counted."""

    files_read: int
    files_skipped: int
    documents_removed: int


def refresh_documents(
    store: Store,
    folder: str,
    table_name: str = FILE_DOCUMENTS_TABLE,
    clock_tick: float = 1.0,
) -> FolderRefreshResult:
    """Create or incrementally update a document table so that it matches a full reindex of the folder.

    The table mirrors a single folder: a document whose file was deleted or emptied is removed. Any difference in size,
    modification time or location counts as a change, so a file restored from a backup is also reread.

    ``clock_tick`` is the file system's timestamp resolution in seconds. A file is not read until one tick after its
    last modification, since another write within that tick could leave both its size and its timestamp unchanged.
    """
    documents = get_corpus_table(store, table_name)
    listing_df = list_markdown(store.spark, folder)
    existing_df = documents.read() if documents.table.exists() else listing_df.limit(0)
    file_metadata = struct(*FILE_METADATA_COLUMNS)
    joined_df = listing_df.join(
        existing_df.select("id", file_metadata.alias("indexed")), "id", "full"
    )
    action = (
        when(col("file_name").isNull(), "remove")
        .when(col("indexed") == file_metadata, "skip")
        .otherwise("read")
    )
    actions_df, metrics = materialize_with_metrics(
        joined_df.select(*listing_df.columns, action.alias("action")),
        **{
            action_name: count_if(col("action") == action_name)
            for action_name in ("read", "skip", "remove")
        },
        work=expr(f"sum(if(action = 'read', file_bytes + {BYTES_PER_OPENING}, 0))"),
        newest=expr("max(if(action = 'read', double(modified_at), 0))"),
    )
    if metrics["read"] or metrics["remove"] or not documents.table.exists():
        time.sleep(
            min(max((metrics["newest"] or 0) + clock_tick - time.time(), 0), clock_tick)
        )
        min_partitions = min(
            store.spark.sparkContext.defaultParallelism, metrics["read"]
        )
        num_partitions = max(
            min_partitions, (metrics["work"] or 0) // BYTES_PER_TASK + 1
        )
        changed_df = (
            actions_df.filter("action = 'read'")
            .drop("action")
            .repartition(num_partitions)
        )
        documents.upsert(
            read_listed_documents(changed_df, folder),
            removed=actions_df.filter("action = 'remove'"),
        )
    return FolderRefreshResult(metrics["read"], metrics["skip"], metrics["remove"])
