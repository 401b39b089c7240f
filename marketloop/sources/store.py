"""Versioned Parquet tables with atomic commits.

Overwriting plain Parquet is unsafe: a concurrent read or a failed job can see a partially deleted
table. Here Spark writes every change to a new directory (a "part"), and a small manifest file then lists
the parts that make up the table. Data files are immutable and are never deleted unless the store has a
version retention limit. Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from marketloop.sources import files
from marketloop.sources.datasets import to_struct_type, create_local_df
from marketloop.sources.scratch import materialize_with_metrics, scratch_folder

# Tables above this row count are pre-filtered before they are joined with a batch.
LARGE_TABLE_ROWS = 10_000_000

# Maximum number of batch keys to push down as a scan filter, which skips most pages of sorted files.
MAX_PUSHED_KEYS = 1000

# Above this many parts, an append also compacts the small ones.
MAX_PARTS = 30

# Spark's default codec does not compress hexadecimal IDs. A codec set on the session takes precedence.
CODEC_SETTING = "spark.sql.parquet.compression.codec"
CODEC = "zstd"


@dataclass(frozen=True)
class TableVersion:
    """Manifest of a table version: its parts with their row counts, oldest first, and writer metadata (``notes``)."""

    number: int = 0
    schema: dict | None = None
    parts: dict[str, int] = field(default_factory=dict)
    notes: dict[str, object] = field(default_factory=dict)


@dataclass
class RetentionTracker:
    """Tracks the files created by a table's writer so they can be deleted after ``keep`` newer versions."""

    keep: int
    own_folders: set[str] = field(default_factory=set)
    own_versions: list[tuple[str, set[str]]] = field(default_factory=list)

    def expired_by(self, manifest_path: str, folders: set[str]) -> list[str]:
        """Register a new version and return this writer's paths that no retained version references."""
        self.own_versions.append((manifest_path, folders))
        if len(self.own_versions) <= self.keep:
            return []
        oldest_manifest, oldest_folders = self.own_versions.pop(0)
        unused = (oldest_folders & self.own_folders).difference(
            *(retained for _, retained in self.own_versions)
        )
        self.own_folders -= unused
        return [oldest_manifest, *unused]


class Table:
    """A versioned table whose readers always see a consistent snapshot."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        retention: RetentionTracker | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.retention = retention

    def version(self) -> TableVersion:
        """Return the latest committed version, or version 0 if the table has never been written."""
        latest = files.find_last_match(
            self.spark, f"{files.escape_glob(self.folder)}/version-*.json"
        )
        return (
            TableVersion(**json.loads(files.first_line(self.spark, latest)))
            if latest
            else TableVersion()
        )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.version().number > 0

    def row_count(self) -> int:
        """Return the row count recorded at write time."""
        return sum(self.version().parts.values())

    def read(self, parts: Sequence[str] | None = None) -> DataFrame:
        """Read the current snapshot, or only the given parts. Later writes do not affect the result."""
        version = self.version()
        if version.schema is None:
            raise FileNotFoundError(f"There is no table at {self.folder}")
        schema = StructType.fromJson(version.schema)
        paths = [
            self._located(part) for part in (version.parts if parts is None else parts)
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_df(self.spark, [], schema)
        )

    def create(
        self, schema: StructType | str, notes: Mapping[str, object] | None = None
    ) -> Table:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(
                TableVersion(
                    1,
                    to_struct_type(schema).toNullable().jsonValue(),
                    notes=dict(notes or {}),
                )
            )
        return self

    def adopt(self, location: str, schema: StructType | str) -> None:
        """Register existing Parquet data as a new table without copying it. The source files are never modified."""
        df = self.spark.read.schema(schema).parquet(location)
        self._publish(
            TableVersion(
                1,
                df.schema.jsonValue(),
                {files.qualify_path(self.spark, location): df.count()},
            )
        )

    def replace(
        self,
        rows: DataFrame,
        notes: Mapping[str, object] | None = None,
        partition_by: Sequence[str] | None = None,
    ) -> int:
        """Overwrite the table with ``rows`` and return the row count. ``notes`` are committed in the same version.

        A table written with ``partition_by`` supports overwrites only, not appends.
        """
        current = self.version()
        part, count = self._write(rows, partition_by)
        self._publish(
            TableVersion(
                current.number + 1,
                rows.schema.toNullable().jsonValue(),
                {part: count},
                dict(notes or {}),
            )
        )
        return count

    def append(self, rows: DataFrame, notes: Mapping[str, object] | None = None) -> int:
        """Append rows by column name, merge ``notes`` and return the row count. An empty append is a no-op."""
        current = self.version()
        if current.schema is None:
            return self.replace(rows, notes)
        schema = StructType.fromJson(current.schema)
        part, count = self._write(rows.select(schema.names).to(schema))
        if count:
            parts = self._tidied({**current.parts, part: count})
            self._publish(
                TableVersion(
                    current.number + 1,
                    current.schema,
                    parts,
                    {**current.notes, **(notes or {})},
                )
            )
        return count

    def annotate(self, notes: Mapping[str, object]) -> None:
        """Merge ``notes`` into the table metadata without changing the data."""
        current = self.version()
        self._publish(
            TableVersion(
                current.number + 1,
                current.schema,
                current.parts,
                {**current.notes, **notes},
            )
        )

    def matching(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the stored rows whose key appears in ``rows``; see :func:`filter_by_batch_keys`."""
        return filter_by_batch_keys(self.read(), self.row_count(), rows, key)

    def missing(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the input rows whose key is not in the table."""
        stored_count = self.row_count()
        if not stored_count:
            return rows
        existing_df = (
            self.matching(rows, key) if stored_count > LARGE_TABLE_ROWS else self.read()
        )
        return rows.join(existing_df.select(key), key, "left_anti").select(rows.columns)

    def append_missing(self, rows: DataFrame, key: str) -> int:
        """Append rows with new keys, sorted by key within each file. The write is idempotent."""
        return self.append(self.missing(rows, key).sortWithinPartitions(key))

    def _tidied(self, parts: dict[str, int]) -> dict[str, int]:
        """Compact small recent parts once the part count exceeds ``MAX_PARTS``.

        The first part and the last two are excluded because jobs read them as the base data and the latest changes.
        """
        if len(parts) <= MAX_PARTS:
            return parts
        first, *middle, previous, last = parts.items()
        to_compact = [middle.pop(), middle.pop()]
        while middle and middle[-1][1] <= sum(count for _, count in to_compact):
            to_compact.append(middle.pop())
        compacted = self._write(
            self.read([part for part, _ in to_compact]).hint("rebalance")
        )
        return dict([first, *middle, compacted, previous, last])

    def _write(
        self, rows: DataFrame, partition_by: Sequence[str] | None = None
    ) -> tuple[str, int]:
        part_path = files.unique_folder_path(self.folder, "part")
        observation = Observation()
        writer = rows.observe(observation, expr("count(*) AS rows")).write
        writer.parquet(
            part_path,
            partitionBy=partition_by,
            compression=self.spark.conf.get(CODEC_SETTING, CODEC),
        )
        if self.retention:
            self.retention.own_folders.add(part_path)
        return part_path.rpartition("/")[2], observation.get["rows"]

    def _located(self, part: str) -> str:
        """Resolve a part's path. Managed parts are relative so the store can be moved; external data is absolute."""
        return files.escape_glob(part if "/" in part else f"{self.folder}/{part}")

    def _publish(self, version: TableVersion) -> None:
        manifest_path = f"{self.folder}/version-{version.number:012d}.json"
        files.write_line_atomically(
            self.spark, manifest_path, json.dumps(asdict(version))
        )
        if self.retention:
            for path in self.retention.expired_by(
                manifest_path, {f"{self.folder}/{part}" for part in version.parts}
            ):
                files.delete_path(self.spark, path)


class Store:
    """A directory of named tables.

    With ``keep_versions``, a long-running job deletes a version's unreferenced files once that many newer versions
    exist. Only files written through this instance are deleted, never external data or files from an earlier run.
    Readers must finish before their version expires.
    """

    def __init__(
        self, spark: SparkSession, folder: str, keep_versions: int | None = None
    ):
        if keep_versions is not None and keep_versions < 2:
            raise ValueError(
                "Keep at least two versions, as jobs read one while they write the next"
            )
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._retentions = defaultdict(
            lambda: RetentionTracker(keep_versions) if keep_versions else None
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Store:
        """Create an empty store that lasts until the application ends."""
        return cls(spark, scratch_folder(spark, "store"))

    def __getitem__(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", self._retentions[name])

    def names(self) -> list[str]:
        """Return all table names in sorted order."""
        folders = files.matching(self.spark, f"{files.escape_glob(self.folder)}/*")
        candidates = (folder.rpartition("/")[2] for folder in folders)
        return [name for name in candidates if self[name].exists()]


def filter_by_batch_keys(
    stored: DataFrame, row_count: int, batch: DataFrame, key: str
) -> DataFrame:
    """Return the rows of ``stored`` whose key appears in ``batch``. ``row_count`` is the size of ``stored``.

    To avoid shuffling a large table for a small batch, a predicate is pushed down to the scan: an IN filter if
    there are few keys, otherwise a range filter, which skips most files when keys increase over time.
    """
    keys_df = batch.select(key)
    if row_count > LARGE_TABLE_ROWS:
        keys_df, key_stats = materialize_with_metrics(
            keys_df.distinct(), low=F.min(key), high=F.max(key), size=F.count("*")
        )
        if key_stats["size"] <= MAX_PUSHED_KEYS:
            return stored.filter(
                col(key).isin([value for (value,) in keys_df.collect()])
            )
        stored = stored.filter(col(key).between(key_stats["low"], key_stats["high"]))
    return stored.join(keys_df, key, "left_semi").select(stored.columns)


def count_rows_by_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each named DataFrame."""
    counts = (
        df.select(lit(name).alias("table_name"), expr("count(*) AS row_count"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)
