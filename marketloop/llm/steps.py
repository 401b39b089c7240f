"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import json
import threading
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    lit,
    make_valid_utf8,
    max_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from marketloop.sources.scratch import scratch_folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Each Arrow batch sent to Python is held in several off-heap copies. Spark's default limit is 64 MB.
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"

# Some steps write megabytes per row. By default, Parquet buffers 100 rows before its first size check.
ROW_GROUPS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}

# Broadcast id tables up to this many rows; larger ones use a shuffle join.
BROADCAST_IDS = 1_000_000

# Maximum number of tasks that a salted join spreads one key's rows across.
SALTS = 1024

# Per-session stack of the cleanup settings saved by in-flight writes. The first entry is the original value.
_settings_found = defaultdict(list)
_settings_lock = threading.Lock()


def stored(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame to shared storage, clean up its shuffle files, and return the stored copy."""
    spark = rows.sparkSession
    folder = scratch_folder(spark, "step")
    _limit_arrow_batch_size(spark)
    with _shuffle_cleanup(spark):
        rows.write.options(**ROW_GROUPS).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`stored`, but also return the row count (``rows``) and ``metrics``, computed in the same pass."""
    observation = Observation()
    metric_columns = [
        metric.alias(name) for name, metric in {"rows": count("*"), **metrics}.items()
    ]
    return stored(rows.observe(observation, *metric_columns)), observation.get


def prepare_id_lookup(ids: DataFrame) -> DataFrame:
    """Materialise a lookup of distinct ids, optionally with a numeric column, for joining to a wide table.

    A small lookup is broadcast to avoid shuffling the wide table.
    """
    lookup, metrics = materialize_with_metrics(ids)
    return _broadcast_if_small(lookup, metrics["rows"])


def deduplicate_by_key(rows: DataFrame, key: str, rank: Column) -> DataFrame:
    """Keep the row with the highest ``rank`` for each key. Rows with a null key are all kept.

    Ties are broken by a hash of the whole row, so task retries are deterministic. Duplicates are first detected from
    the key column alone. If there are few enough duplicate keys to broadcast, only their rows are shuffled.
    """
    counts = (
        rows.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(count("*"))
        .toDF("id", "times")
    )
    duplicate_keys, metrics = materialize_with_metrics(
        counts.filter("times > 1").select("id")
    )
    if not metrics["rows"]:
        return rows
    ids = _broadcast_if_small(duplicate_keys, metrics["rows"])
    unique_df, duplicates_df = (
        rows.join(ids, rows[key] == ids["id"], how)
        for how in ("left_anti", "left_semi")
    )
    row = struct("*")
    deduped_df = duplicates_df.groupBy(key).agg(
        max_by(row, struct(rank, xxhash64(to_json(row)))).alias("row")
    )
    return unique_df.union(deduped_df.select("row.*"))


def salted_join(
    facts: DataFrame, lookup: DataFrame, key: str, salt: Column
) -> DataFrame:
    """Left-join materialised facts to a lookup with one row per key, using salting to handle key skew.

    ``salt`` is a hash that varies among rows with the same key. Lookup rows are replicated only for salts that occur.
    """
    salted_facts = facts.withColumn("salt", pmod(salt, lit(SALTS)))
    salted_lookup = salted_facts.select(key, "salt").distinct().join(lookup, key)
    return salted_facts.join(salted_lookup, [key, "salt"], "left").drop("salt")


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def apply_arrow_udf(
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    return_type: str,
    column: Column,
) -> Column:
    """Apply ``func`` to a column as an iterator UDF that consumes and yields each task's Arrow arrays."""

    def iterator_udf(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return func(arrays)

    _limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(iterator_udf, return_type)(column)


def compute_range_offset(rows: DataFrame, key: str, amount: Column) -> Column:
    """Return a column with the sum of ``amount`` over all preceding ranges, where ``key`` is the range index.

    Expects materialised rows. Collects one sum per range to the driver.
    """
    range_sums = dict(rows.groupBy(key).agg(F.sum(amount)).collect())
    offsets = [0]
    for range_index in range(max(range_sums, default=0)):
        offsets.append(offsets[-1] + range_sums.get(range_index, 0))
    return from_json(lit(json.dumps(offsets)), "array<bigint>")[col(key)]


def estimate_task_count(rows: DataFrame, amount: int, max_per_task: int) -> int:
    """Return enough tasks to split ``amount`` into shares of at most ``max_per_task`` and keep every core busy."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism, -(-amount // max_per_task)
    )


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup until the last of the session's concurrent writes has finished."""
    with _settings_lock:
        _settings_found[spark].append(spark.conf.get(SHUFFLE_CLEANUP))
        spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(SHUFFLE_CLEANUP, _settings_found[spark].pop())


def _broadcast_if_small(ids: DataFrame, row_count: int) -> DataFrame:
    return broadcast(ids) if row_count <= BROADCAST_IDS else ids


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size limit unless already configured. It is never restored, because evaluation is lazy."""
    if spark.conf.get(BATCH_LIMIT, None) is None:
        spark.conf.set(BATCH_LIMIT, BATCH_BYTES)
