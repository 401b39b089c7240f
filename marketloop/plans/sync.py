"""Replicate transactional tables to the analytical store."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from marketloop.operators.loading import ORDER_TABLES, SURROGATE_COLUMNS
from marketloop.operators.logs import CHRONOLOGICAL_ORDER, SYNCED_COLUMNS
from marketloop.operators.ordering import with_row_number
from marketloop.session import run_concurrently
from marketloop.sources import files
from marketloop.sources.csv_files import read_compressed, read_typed, write_csv
from marketloop.sources.datasets import create_local_df
from marketloop.sources.outbox import Outbox, get_insight_outbox
from marketloop.sources.scratch import scratch_folder
from marketloop.sources.store import Store, Table

logger = logging.getLogger(__name__)

INSIGHTS = "agent_insights"
SYNCED_TABLES = (*ORDER_TABLES, INSIGHTS)
ROUND_SIZE = 5_000
ROUNDS_PER_WRITE = 20_000

LOAD_REPORT = "table_name string, rows_written bigint, status string"
SYNC_REPORT = (
    "table_name string, status string, rows_copied bigint, rows_in_target bigint"
)


def load_csv_table(
    store: Store, name: str, folder: str, schema: StructType | str
) -> DataFrame:
    """Overwrite a table from a CSV export, matching columns to ``schema`` by name, and return a load report."""
    rows_written = store[name].replace(read_typed(store.spark, folder, schema))
    return create_local_df(store.spark, [(name, rows_written, "success")], LOAD_REPORT)


def bootstrap_insight_replica(outbox: Outbox, copy: Table) -> None:
    """Create the insight replica if it is missing, backfilling the rows already marked as synced in the outbox."""
    if not copy.exists():
        copy.replace(outbox.read().filter(outbox.flag).select(*SYNCED_COLUMNS))


def create_missing_replicas(source: Store, target: Store) -> None:
    """Create any replica tables missing from the analytical store, so that marts can be built even without data."""
    for name in ORDER_TABLES:
        target[name].create(source[name].read().drop(*SURROGATE_COLUMNS).schema)
    bootstrap_insight_replica(get_insight_outbox(source), target[INSIGHTS])


def sync_tables(
    source: Store,
    target: Store,
    tables: Sequence[str] | None = None,
    export_folder: str | None = None,
) -> DataFrame:
    """Export tables as CSV, load the exports into ``target``, and report a status for each.

    The order tables overwrite their replicas, while pending insights are appended and then marked as synced. The status
    is ``success``, ``empty`` (no rows to copy, so the replica is unchanged), ``skipped`` (not in ``SYNCED_TABLES``)
    or ``error``. A failure in one table does not block the others.

    Exports to an ``export_folder`` are uncompressed. Without one, they are temporary and compressed.
    """
    spark = source.spark
    compressed = not export_folder
    export_folder = export_folder or scratch_folder(spark, "exports")

    def sync_with_status(name: str) -> tuple:
        if name not in SYNCED_TABLES:
            return name, "skipped", 0, 0
        try:
            rows_copied = _sync_table(
                source,
                target[name],
                name,
                files.unique_folder_path(export_folder, name),
                compressed,
            )
            status = "success" if rows_copied else "empty"
        except Exception:
            logger.exception("Could not sync %s", name)
            rows_copied, status = 0, "error"
        return name, status, rows_copied, target[name].row_count()

    return create_local_df(
        spark,
        run_concurrently(
            spark, sync_with_status, dict.fromkeys(tables or SYNCED_TABLES)
        ),
        SYNC_REPORT,
    )


def _sync_table(
    source: Store, copy: Table, name: str, export_path: str, compressed: bool
) -> int:
    outbox = get_insight_outbox(source)
    rows = (
        outbox.pending().select(*SYNCED_COLUMNS)
        if name == INSIGHTS
        else source[name].read().drop(*SURROGATE_COLUMNS)
    )
    if not write_csv(rows, export_path, compressed=compressed):
        return 0
    exported = (read_compressed if compressed else read_typed)(
        source.spark, export_path, rows.schema
    )
    return (
        append_and_mark_synced(outbox, exported, copy)
        if name == INSIGHTS
        else copy.replace(exported)
    )


def append_and_mark_synced(outbox: Outbox, rows: DataFrame, target: Table) -> int:
    """Append the outbox rows missing from ``target``, mark all of ``rows`` as synced, and return the number appended.

    Safe to retry: if the job fails between the two steps, the rows stay pending and the next run only marks them.
    """
    rows_appended = target.append_missing(rows, "id")
    outbox.mark(rows)
    return rows_appended


def sync_insights(outbox: Outbox, target: Table) -> int:
    """Sync every pending insight to the analytical table exactly once and return the number appended."""
    return append_and_mark_synced(
        outbox, outbox.pending().select(*SYNCED_COLUMNS), target
    )


def drain_insight_backlog(
    outbox: Outbox,
    target: Table,
    round_size: int = ROUND_SIZE,
    rounds_per_write: int = ROUNDS_PER_WRITE,
) -> int:
    """Sync all pending insights in numbered rounds, oldest first, and return the backlog size.

    Querying the oldest rows for each round would scan the backlog once per ``round_size`` rows. Instead, a single sort
    assigns every row its ``round_no`` and ``position``, and complete rounds are then written and marked as synced
    in batches. A restart marks the rows already written and resumes after them.
    """
    last_round = 0
    if target.row_count():
        outbox.mark(target.read())
        last_round = target.read().agg(F.max("round_no")).first()[0]
    backlog = with_row_number(
        outbox.pending().select(*SYNCED_COLUMNS), CHRONOLOGICAL_ORDER, "place", after=-1
    )
    with_rounds = backlog.selectExpr(
        "*",
        f"int(place DIV {round_size} + {last_round + 1}) AS round_no",
        f"int(place % {round_size} + 1) AS position",
    )
    backlog_size = backlog.count()
    rows_per_write = round_size * rounds_per_write
    target.create(with_rounds.drop("place").schema)
    for offset in range(0, backlog_size, rows_per_write):
        batch = with_rounds.filter(
            col("place").between(offset, offset + rows_per_write - 1)
        )
        target.append(batch)
        outbox.mark(batch)
    return backlog_size
