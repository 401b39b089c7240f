"""Hash-bucketed tables for batch key lookups without a full table scan.

Keys such as document IDs are randomly distributed, so range-based data skipping is ineffective. Instead, rows are
partitioned by a hash of the key, and a lookup reads only the partitions for the requested keys. The bucket count
grows with the table, so the lookup cost per key stays constant.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from marketloop.sources.store import Table

BUCKET_COLUMN = "bucket"
BUCKETED_BY_KEY = "bucketed_by"

ROWS_PER_BUCKET = 4096

# MAX_BUCKETS also caps the partition directories to list and the bucket IDs that a lookup collects to the driver.
MIN_BUCKETS, MAX_BUCKETS = 16, 1 << 17


@dataclass(frozen=True)
class BucketedSnapshot:
    """A single version of a bucketed table. Files are listed once on open rather than on every lookup."""

    rows: DataFrame
    key: str
    count: int

    @classmethod
    def write(
        cls,
        table: Table,
        rows: DataFrame,
        key: str,
        rows_per_bucket: int = ROWS_PER_BUCKET,
    ) -> BucketedSnapshot:
        """Overwrite the table with one file per bucket, sorted by ``key``. Evaluates ``rows`` twice."""
        num_buckets = min(
            max(-(-rows.count() // rows_per_bucket), MIN_BUCKETS), MAX_BUCKETS
        )
        bucketed_df = rows.withColumn(
            BUCKET_COLUMN, _bucket_id(col(key), num_buckets)
        ).repartition(BUCKET_COLUMN)
        table.replace(
            bucketed_df.sortWithinPartitions(BUCKET_COLUMN, key),
            {BUCKETED_BY_KEY: [key, num_buckets]},
            partition_by=[BUCKET_COLUMN],
        )
        return cls.open(table)

    @classmethod
    def open(cls, table: Table) -> BucketedSnapshot:
        """Open a table written by :meth:`write`."""
        return cls(table.read(), *table.version().notes[BUCKETED_BY_KEY])

    def holding(self, keys_df: DataFrame) -> DataFrame:
        """Return all rows in the buckets that the given keys hash to. Join on the key to get the exact matches."""
        key_col = col(self.key).cast(self.rows.schema[self.key].dataType)
        bucket_ids = sorted(
            bucket_id
            for (bucket_id,) in keys_df.select(_bucket_id(key_col, self.count))
            .distinct()
            .collect()
        )
        return self.rows.filter(
            f"{BUCKET_COLUMN} IN ({', '.join(map(str, bucket_ids))})"
            if bucket_ids
            else "false"
        ).drop(BUCKET_COLUMN)


def _bucket_id(key: Column, num_buckets: int) -> Column:
    return pmod(xxhash64(key), lit(num_buckets)).cast("int")
