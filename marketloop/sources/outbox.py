"""Outbox tables for agent insights and analytical results awaiting downstream processing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from marketloop import schemas
from marketloop.operators.ordering import with_row_number
from marketloop.sources.scratch import materialize_with_metrics
from marketloop.sources.store import LARGE_TABLE_ROWS, Store


class Outbox:
    """An append-only log with a processed flag on each row.

    Marking rows appends their ids to a side table instead of rewriting the log, so the write cost scales
    with the number of ids. Rows added through :meth:`append` retain their source ``call_id``.
    """

    def __init__(self, store: Store, name: str, flag_column: str):
        self.name = name
        self.flag = flag_column
        self.schema = f"{schemas.SCHEMAS_BY_TABLE[name]}, call_id bigint"
        self.log = store[name]
        self.done = store[f"{name}_{flag_column}"]

    def start_from(self, location: str) -> Outbox:
        """Initialize the log from existing Parquet data."""
        self.log.adopt(location, self.schema)
        return self

    def read(self) -> DataFrame:
        """Return all rows with their current flag value."""
        log_df = self._rows()
        if not self.done.row_count():
            return log_df
        joined_df = log_df.join(
            self.done.read().withColumn("_done", lit(True)), "id", "left"
        )
        return joined_df.withColumn(self.flag, coalesce("_done", self.flag)).drop(
            "_done"
        )

    def pending(self) -> DataFrame:
        """Return the rows whose flag is false. Rows with a null flag are not pending.

        When many rows have been processed, the pending ids are computed first to avoid shuffling the text of
        processed rows and to allow old files to be skipped.
        """
        candidates_df = self._rows().filter(f"NOT {self.flag}")
        processed_count = self.done.row_count()
        if processed_count <= LARGE_TABLE_ROWS:
            return (
                candidates_df.join(self.done.read(), "id", "left_anti")
                if processed_count
                else candidates_df
            )
        pending_ids_df, metrics = materialize_with_metrics(
            candidates_df.select("id").join(self.done.read(), "id", "left_anti"),
            low=F.min("id"),
        )
        return candidates_df.filter(col("id") >= metrics["low"]).join(
            pending_ids_df, "id", "left_semi"
        )

    def logged_calls(self) -> DataFrame:
        """Return the rows added through :meth:`append`, with ``call_id`` as the first column."""
        calls_df = self.read().filter("call_id IS NOT NULL")
        return calls_df.select("call_id", *calls_df.drop("call_id").columns)

    def mark(self, ids_df: DataFrame) -> int:
        """Set the flag on rows whose ``id`` is in ``ids_df`` and return the number of rows changed.

        Unknown ids are ignored, so they cannot flag a row that is appended later.
        """
        unflagged_ids_df = self._rows().filter(f"{self.flag} IS NOT TRUE").select("id")
        return self.done.append_missing(
            unflagged_ids_df.join(ids_df.select("id").distinct(), "id", "left_semi"),
            "id",
        )

    def append(self, entries_df: DataFrame) -> int:
        """Append one pending entry per new ``call_id`` and return the number of rows added.

        Ids continue from the log's maximum id and are assigned in order of ``created_at`` and ``call_id``.
        """
        max_id = self._rows().agg(F.max("id")).first()[0] or 0
        new_df = with_row_number(
            self.log.missing(entries_df, "call_id"),
            ["created_at", "call_id"],
            "id",
            after=max_id,
        )
        return self.log.append(new_df.withColumn(self.flag, lit(False)))

    def _rows(self) -> DataFrame:
        return self.log.create(self.schema).read()


def get_insight_outbox(store: Store) -> Outbox:
    """Return the outbox of advisor answers to be synced to the analytical store."""
    return Outbox(store, "agent_insights", "synced")


def get_result_outbox(store: Store) -> Outbox:
    """Return the outbox of analyst results to be used for prompt enrichment."""
    return Outbox(store, "analytical_results", "consumed")
