"""A merge-on-read table with one current row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from marketloop.operators.ordering import last_per_key
from marketloop.sources.store import Table

UPLOAD_NO = "upload_no"
KEY_COLUMNS_PROPERTY = "keyed_by"
MIN_PARTS_TO_COMPACT = 8


class KeyedTable:
    """A table whose upsert cost scales with the batch size rather than the table size.

    Batches are appended and deduplicated by key on read. The row with the greatest ``newest_by`` is kept,
    regardless of arrival order; by default, that is the latest upload. The table is compacted once the
    later batches together reach the size of the first, which limits write amplification.
    Every file is sorted by key, so point lookups read only the relevant pages. Deletes are stored as
    tombstones, marked by a negative upload number, until compaction drops them and the rows they delete.
    """

    def __init__(self, table: Table, key: str, newest_by: str = UPLOAD_NO):
        self.table = table
        self.key = key
        self.newest_by = newest_by

    def create(self, schema: StructType | str) -> KeyedTable:
        """Create an empty table if none exists, recording the key and ordering columns so any reader can deduplicate it."""
        self.table.create(schema, {KEY_COLUMNS_PROPERTY: [self.key, self.newest_by]})
        return self

    def upsert(self, df: DataFrame, removed: DataFrame | None = None) -> int:
        """Upsert ``df`` and delete the keys in ``removed`` in one commit, returning the number of rows written.

        Keys must be unique across both inputs.
        """
        if self.newest_by == UPLOAD_NO:
            upload_no = lit(self.table.version().number + 1).cast("bigint")
            df = df.withColumn(UPLOAD_NO, upload_no)
            if removed is not None:
                df = df.unionByName(
                    removed.select(self.key, (-upload_no).alias(UPLOAD_NO)), True
                )
        elif removed is not None:
            raise ValueError(
                "Keys can be removed only from a table in which the later upload wins"
            )
        row_count = self.create(df.schema).table.append(
            df.sortWithinPartitions(self.key)
        )
        part_sizes = list(self.table.version().parts.values())
        if (
            len(part_sizes) >= MIN_PARTS_TO_COMPACT
            and sum(part_sizes[1:]) >= part_sizes[0]
        ):
            self.compact()
        return row_count

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._current().drop(UPLOAD_NO)

    def compact(self) -> None:
        """Rewrite the table without its superseded rows."""
        self.table.replace(
            self._current().sortWithinPartitions(self.key), self.table.version().notes
        )

    def _current(self) -> DataFrame:
        if self.newest_by == UPLOAD_NO:
            return self._settled(F.abs(UPLOAD_NO)).filter(col(UPLOAD_NO) > 0)
        return self._settled(col(self.newest_by))

    def _settled(self, order_by: Column) -> DataFrame:
        parts = list(self.table.version().parts)
        base_df = self.table.read(parts[:1])
        if len(parts) <= 1:
            return base_df
        updates_df = self.table.read(parts[1:])
        updated_keys_df = updates_df.select(self.key)
        candidates_df = base_df.join(
            updated_keys_df, self.key, "left_semi"
        ).unionByName(updates_df)
        latest_df = last_per_key(candidates_df, self.key, order_by)
        return (
            base_df.join(updated_keys_df, self.key, "left_anti")
            .unionByName(latest_df)
            .select(base_df.columns)
        )
