"""Streaming jobs for agent call ingestion and outbox delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marketloop import schemas
from marketloop.functions.dates import utc_date
from marketloop.sources.store import Store
from marketloop.streaming.runner import start_foreach_batch, create_stream_writer

CALL_EVENTS = "call_events"

# Queue name -> (processed flag column, label column, body column).
QUEUES = {
    "insights": ("synced", "agent_name", "answer"),
    "results": ("consumed", "analysis_type", "result_summary"),
}


def ingest_calls(
    calls: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append each call event with its UTC ``call_date``. There is no watermark, so late events are never dropped."""
    events_df = calls.withColumn("call_date", utc_date("called_at"))
    return create_stream_writer(events_df, store, CALL_EVENTS, every).start(
        f"{store.folder}/{CALL_EVENTS}", "parquet"
    )


def read_ingested_calls(store: Store) -> DataFrame:
    """Read the events committed by :func:`ingest_calls`."""
    return store.spark.read.schema(
        f"{schemas.AGENT_CALLS_SCHEMA}, call_date date"
    ).parquet(f"{store.folder}/{CALL_EVENTS}")


def deliver_pending(
    log_df: DataFrame, store: Store, queue: str, every: str | None = None
) -> StreamingQuery:
    """Deliver each pending row of the ``insights`` or ``results`` log to ``delivered_<queue>`` exactly once."""
    flag_col = QUEUES[queue][0]
    pending_df = log_df.filter(f"NOT {flag_col}").drop(flag_col)
    target = store[f"delivered_{queue}"].create(pending_df.schema)

    def deliver_batch(batch_df: DataFrame, _: int) -> None:
        target.append_missing(batch_df.dropDuplicates(["id"]), "id")

    return start_foreach_batch(
        pending_df, store, f"delivered_{queue}", deliver_batch, every
    )


def read_delivered(store: Store) -> DataFrame:
    """Read the delivered rows of both queues as ``queue``, ``id``, ``created_at``, ``label`` and ``body``."""
    insights_df, results_df = (
        store[f"delivered_{queue}"]
        .read()
        .selectExpr(
            f"'{queue}' AS queue",
            "id",
            "created_at",
            f"{label_col} AS label",
            f"{body_col} AS body",
        )
        for queue, (_, label_col, body_col) in QUEUES.items()
    )
    return insights_df.unionByName(results_df)
