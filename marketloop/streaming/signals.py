"""Streaming jobs that extract signals from work texts and CRM records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.streaming import StreamingQuery

from marketloop.functions.dates import utc_date
from marketloop.operators.opportunities import flatten
from marketloop.operators.ordering import last_per_key
from marketloop.operators.signals import classify_texts, with_signal
from marketloop.sources.keyed import KeyedTable
from marketloop.sources.store import Store
from marketloop.sources.totals import update_totals
from marketloop.streaming.runner import start_foreach_batch

TEXT_SIGNALS = "text_signals"
DAILY_COUNTS = "daily_signal_counts"
COUNT_KEYS = ("signal_date", "signal_type")
COUNT_SCHEMA = (
    "signal_date date, signal_type string, signal_count bigint, text_count bigint"
)

OPPORTUNITY_STATE = "opportunity_state"
STATE_SCHEMA = """id string, seq bigint, name string, account string, status string, estimated_value double,
    close_date date, signal_type string, summary string"""


def count_signals(
    texts: DataFrame, store: Store, rules: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each new text's signals to ``text_signals`` and update ``daily_signal_counts``.

    A text's signals are written together and exactly once, so distinct text counts are additive across batches.
    Late-arriving texts are counted under the date they were sent.
    """
    signals_table = store[TEXT_SIGNALS]
    counts_table = store[DAILY_COUNTS].create(COUNT_SCHEMA)

    def aggregate_daily_counts(signals_df: DataFrame) -> DataFrame:
        grouped = signals_df.groupBy(*COUNT_KEYS)
        return grouped.agg(
            count("*").alias("signal_count"), count_distinct("seq").alias("text_count")
        )

    def classify_batch(batch_df: DataFrame, _: int) -> None:
        new_df = (
            signals_table.missing(batch_df, "seq")
            .dropDuplicates(["seq"])
            .withColumn("signal_date", utc_date("sent_at"))
        )
        signals_table.append(classify_texts(new_df, rules, keep=("signal_date",)))
        update_totals(counts_table, signals_table, COUNT_KEYS, aggregate_daily_counts)

    return start_foreach_batch(texts, store, DAILY_COUNTS, classify_batch, every)


def _get_state_table(store: Store) -> KeyedTable:
    return KeyedTable(store[OPPORTUNITY_STATE], "id", newest_by="seq").create(
        STATE_SCHEMA
    )


def track_opportunities(
    records: DataFrame, store: Store, rules: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert each opportunity's state and signal.

    The record with the highest ``seq`` replaces the entire row, regardless of arrival order.
    """
    state_table = _get_state_table(store)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        state_table.upsert(
            with_signal(last_per_key(flatten(batch_df), "id", "seq"), rules)
        )

    return start_foreach_batch(records, store, OPPORTUNITY_STATE, upsert_batch, every)


def read_opportunity_state(store: Store) -> DataFrame:
    """Read the current opportunity state maintained by :func:`track_opportunities`."""
    return _get_state_table(store).read()
