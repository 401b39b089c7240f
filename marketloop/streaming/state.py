"""Stateful queries that track keys in Spark's state store, so the cost of a batch does not grow with history.

Duplicate keys can arrive arbitrarily late, so no watermark bounds the state. It is therefore kept in RocksDB on the
executors' disks, with changelog checkpointing so that each batch writes only its changes. The state of a lost
executor is restored from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline_outer, lit, struct, substring_index
from pyspark.sql.streaming import StreamingQuery

from marketloop.session import run_concurrently, apply_default_settings
from marketloop.sources import files
from marketloop.sources.scratch import scratch_folder
from marketloop.sources.store import Store, Table
from marketloop.streaming.runner import get_checkpoint_location, start_foreach_batch

STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

STATE_KEY_SCHEMA = "target string, claim string"


def start_stateful_query(
    stream_df: DataFrame,
    store: Store,
    job_name: str,
    process_batch: Callable[[DataFrame, int], object],
    every: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch of a stateful stream; aggregations emit only updated groups.

    Every action on the batch would rerun the stateful operators, so it is materialized to Parquet first.
    """

    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        staging_path = scratch_folder(store.spark, "batch")
        batch_df.write.parquet(staging_path)
        process_batch(
            store.spark.read.schema(batch_df.schema).parquet(staging_path), batch_id
        )

    apply_default_settings(store.spark, STATE_STORE_CONFIG)
    return start_foreach_batch(
        stream_df, store, job_name, materialize_and_process, every, output_mode="update"
    )


@dataclass(frozen=True)
class InsertTarget:
    """An insert-only target table, deduplicated on ``key``.

    ``wanted`` filters the input records, and ``rows`` transforms them into one row per key. Keys cannot be removed
    from the state, so if any are deleted from the table, its keys are tracked under a new ``generation``.
    """

    table: str
    key: str
    wanted: Column
    rows: Callable[[DataFrame], DataFrame]
    generation: int = 0

    @property
    def target(self) -> str:
        """The state store namespace for this generation of the table's keys."""
        return f"{self.table}/{self.generation}" if self.generation else self.table

    def claims(self, df: DataFrame) -> DataFrame:
        """Return the keys of ``df`` in the state key schema shared by all target tables.

        Both columns are made nullable; otherwise the state schema would depend on which sources a batch has read.
        """
        state_key = struct(
            lit(self.target).alias("target"),
            col(self.key).cast("string").alias("claim"),
        )
        return df.select(inline_outer(array(state_key)))


class _InsertProgress(NamedTuple):
    """Stream progress kept in table metadata: the last committed ``batch`` and the resulting table ``version``.

    Up to and including batch ``unsure_until``, the state may be missing keys inserted by other writers.
    """

    version: int = 0
    batch: int = -1
    unsure_until: int = -1
    generation: int = 0


def start_deduplicated_inserts(
    records_df: DataFrame,
    store: Store,
    job_name: str,
    targets: Sequence[InsertTarget],
    every: str | None,
) -> StreamingQuery:
    """Append rows with new keys to each target table without scanning it.

    The state only identifies new keys. The records bypass deduplication, so ``InsertTarget.rows`` receives all of a
    batch's records for a new key and can choose among them. Each table commits the batch ID with the data, so replays
    are idempotent.

    If another job has written to a table since the stream last ran, its keys are read once to seed the state.
    A key deleted by such a job is reinserted when it next arrives.
    """
    seed_keys_path = f"{get_checkpoint_location(store, job_name)}-known-keys"
    files.ensure_folder(store.spark, seed_keys_path)
    for target in targets:
        if not (table := store[target.table]).exists():
            table.create(target.rows(records_df).schema)
    targets = [
        _sync_target_state(target, store, job_name, seed_keys_path)
        for target in targets
    ]

    def insert_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            store.spark,
            lambda target: _append_new_rows(
                store[target.table], job_name, target, batch_df, batch_id
            ),
            targets,
        )

    seed_keys_df = store.spark.readStream.schema(STATE_KEY_SCHEMA).parquet(
        files.escape_glob(seed_keys_path)
    )
    keys_df = reduce(
        DataFrame.union,
        (target.claims(records_df.filter(target.wanted)) for target in targets),
        seed_keys_df,
    )
    combined_df = records_df.select(struct("*").alias("record")).unionByName(
        keys_df.dropDuplicates(), allowMissingColumns=True
    )
    return start_stateful_query(combined_df, store, job_name, insert_batch, every)


def _sync_target_state(
    target: InsertTarget, store: Store, job_name: str, seed_keys_path: str
) -> InsertTarget:
    """Return the target at its current generation, writing its keys to ``seed_keys_path`` if the table has changed."""
    table = store[target.table]
    next_batch_id = _get_next_batch_id(store, job_name)
    progress = _get_progress(table, job_name)
    version = table.version().number
    if next_batch_id and progress.version == version:
        return replace(target, generation=progress.generation)
    if next_batch_id or files.matching(
        store.spark, f"{files.escape_glob(seed_keys_path)}/part-*"
    ):
        state_keys_df = _read_state_keys(store, job_name, seed_keys_path).filter(
            substring_index("target", "/", 1) == target.table
        )
        (latest_generation,) = state_keys_df.selectExpr(
            "nvl(max(try_cast(split_part(target, '/', 2) AS long)), 0)"
        ).first()
        target = replace(target, generation=latest_generation)
        deleted_keys_df = state_keys_df.filter(col("target") == target.target).join(
            target.claims(table.read()), "claim", "left_anti"
        )
        target = (
            target
            if deleted_keys_df.isEmpty()
            else replace(target, generation=latest_generation + 1)
        )
    if table.row_count():
        target.claims(table.read()).write.mode("append").parquet(seed_keys_path)
    table.annotate(
        {
            job_name: _InsertProgress(
                version + 1, unsure_until=next_batch_id, generation=target.generation
            )
        }
    )
    return target


def _read_state_keys(store: Store, job_name: str, seed_keys_path: str) -> DataFrame:
    """Return the state keys as of the last committed batch, plus the seed keys, which may not be ingested yet."""
    spark = store.spark
    checkpoint = get_checkpoint_location(store, job_name)
    seed_keys_df = spark.read.schema(STATE_KEY_SCHEMA).parquet(
        files.escape_glob(seed_keys_path)
    )
    if not files.matching(spark, f"{files.escape_glob(checkpoint)}/commits/[0-9]*"):
        return seed_keys_df
    return seed_keys_df.unionByName(
        spark.read.format("statestore").load(checkpoint).select("key.*")
    )


def _append_new_rows(
    table: Table,
    job_name: str,
    target: InsertTarget,
    batch_df: DataFrame,
    batch_id: int,
) -> None:
    progress = _get_progress(table, job_name)
    new_keys_df = batch_df.filter(col("target") == target.target).select("claim")
    if progress.batch >= batch_id or new_keys_df.isEmpty():
        return
    records_df = (
        batch_df.filter("target IS NULL").select("record.*").filter(target.wanted)
    )
    new_df = records_df.join(
        new_keys_df, col(target.key).cast("string") == col("claim"), "left_semi"
    )
    if batch_id <= progress.unsure_until:
        new_df = table.missing(new_df, target.key)
    table.append(
        target.rows(new_df),
        {
            job_name: progress._replace(
                version=table.version().number + 1, batch=batch_id
            )
        },
    )


def _get_progress(table: Table, job_name: str) -> _InsertProgress:
    return _InsertProgress(*table.version().notes.get(job_name, ()))


def _get_next_batch_id(store: Store, job_name: str) -> int:
    """Return the first batch ID not in the offset log. An earlier uncommitted batch is replayed with the same input."""
    offset_files = files.matching(
        store.spark,
        f"{files.escape_glob(get_checkpoint_location(store, job_name))}/offsets/[0-9]*",
    )
    return max((int(path.rpartition("/")[2]) + 1 for path in offset_files), default=0)
