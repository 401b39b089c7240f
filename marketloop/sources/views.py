"""Current-state views of a store's tables for querying."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketloop.sources.keyed import KEY_COLUMNS_PROPERTY, KeyedTable
from marketloop.sources.outbox import get_insight_outbox, get_result_outbox
from marketloop.sources.store import Store


def read_current_tables(store: Store) -> dict[str, DataFrame]:
    """Return all tables by name. Keyed tables omit superseded rows, and outbox logs have their current flags."""
    outboxes = {
        outbox.name: outbox
        for outbox in (get_insight_outbox(store), get_result_outbox(store))
        if outbox.done.exists()
    }

    def read_table(name: str) -> DataFrame:
        if key_columns := store[name].version().notes.get(KEY_COLUMNS_PROPERTY):
            return KeyedTable(store[name], *key_columns).read()
        return outboxes.get(name, store[name]).read()

    return {name: read_table(name) for name in store.names()}


def register_views(store: Store) -> None:
    """Register each table from :func:`read_current_tables` as a temporary view for ``spark.sql``."""
    for name, df in read_current_tables(store).items():
        df.createOrReplaceTempView(name)
