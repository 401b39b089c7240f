"""End-to-end pipeline: load files into transactional tables, sync to the analytical store, and write results back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketloop.operators.loading import (
    ITEMS_SPEC,
    ORDER_TABLES,
    ORDERS_SPEC,
    PAYMENTS_SPEC,
)
from marketloop.plans import advisor, analyst
from marketloop.plans.freshness import fingerprint_files, refresh, fingerprint_tables
from marketloop.plans.indexing import (
    CORPUS_TABLE,
    StoredIndex,
    get_corpus_table,
    index_shop_files,
)
from marketloop.plans.marts import MARTS, write_marts
from marketloop.plans.reload import QUARANTINE_TABLE, reload_tables
from marketloop.plans.sync import INSIGHTS, create_missing_replicas, sync_tables
from marketloop.session import run_concurrently
from marketloop.sources.outbox import get_insight_outbox, get_result_outbox
from marketloop.sources.shop_files import ShopFiles
from marketloop.sources.store import Store, count_rows_by_table


def run_cycle(
    transactional: Store,
    analytical: Store,
    data_folder: str,
    calls: DataFrame,
    cycle_no: int = 1,
    prefixes: ShopFiles = ShopFiles(),
    multiline: bool = True,
) -> DataFrame:
    """Run one cycle, and return the ``refreshed`` flag and ``row_count`` of every ``item`` it maintains.

    The cycle loads and indexes the shop files, answers the advisor's questions, syncs orders and insights,
    builds the marts and writes back the analyst's results. Finally, it reserves the latest results for
    the next question, once per ``cycle_no``.

    The first run does a full load. Later runs detect changes with :mod:`marketloop.plans.freshness` and write only
    stale or missing tables; only new calls are appended to the logs. An interrupted cycle is safe to rerun.
    Disable ``multiline`` if no field in the order files spans multiple lines.
    """
    insight_outbox = get_insight_outbox(transactional)
    result_outbox = get_result_outbox(transactional)
    tables = {
        **{name: analytical[name] for name in (*ORDER_TABLES, *MARTS)},
        "corpus": transactional[CORPUS_TABLE],
        "prompts": transactional[advisor.PROMPTS_TABLE],
        "agent_insights": insight_outbox.log,
        "synced_insights": analytical[INSIGHTS],
        "analytical_results": result_outbox.log,
        "next_enrichment": transactional[advisor.NEXT_ENRICHMENT_TABLE],
    }
    is_first_run = not tables["next_enrichment"].exists()
    parts_before = {item: table.version().parts for item, table in tables.items()}

    def run_advisor() -> None:
        _refresh_corpus(transactional, data_folder, prefixes)
        index = StoredIndex(transactional).refresh()
        advisor.answer_questions(
            transactional, calls, get_corpus_table(transactional).read(), index
        )

    stages = [
        lambda: _refresh_orders(transactional, data_folder, prefixes, multiline),
        run_advisor,
    ]
    run_concurrently(transactional.spark, lambda stage: stage(), stages)
    _refresh_analytical(transactional, analytical)
    analyst.append_results(transactional, calls)
    reserved_block = advisor.reserve_next_enrichment(transactional, cycle_no)

    refreshed_items = [
        item
        for item, table in tables.items()
        if is_first_run or table.version().parts != parts_before[item]
    ]
    row_counts = count_rows_by_table(
        {
            **{item: table.read() for item, table in tables.items()},
            "corpus": get_corpus_table(transactional).read(),
            "next_enrichment": reserved_block.selectExpr("explode(result_ids)"),
            "pending_insights": insight_outbox.pending(),
            "pending_results": result_outbox.pending(),
        }
    )
    item_col = col("table_name")
    return row_counts.select(
        item_col.alias("item"),
        item_col.isin(refreshed_items).alias("refreshed"),
        "row_count",
    )


def _refresh_orders(
    store: Store, folder: str, prefixes: ShopFiles, multiline: bool
) -> None:
    """Reload stale order tables. Items and payments also depend on the order files, which determine orphan rows."""
    datasets = prefixes.orders, prefixes.items, prefixes.payments
    orders, items, payments = (
        fingerprint_files(store.spark, folder, dataset) for dataset in datasets
    )
    input_fingerprints = {
        ORDERS_SPEC.table: orders,
        ITEMS_SPEC.table: orders | items,
        PAYMENTS_SPEC.table: orders | payments,
    }

    def reload(stale_tables: list[str]) -> None:
        is_partial_reload = store[QUARANTINE_TABLE].exists() and stale_tables != [
            QUARANTINE_TABLE
        ]
        reload_tables(
            store,
            folder,
            names=prefixes,
            multiline=multiline,
            tables=stale_tables if is_partial_reload else ORDER_TABLES,
        )

    refresh(
        store,
        {**input_fingerprints, QUARANTINE_TABLE: orders | items | payments},
        reload,
    )


def _refresh_corpus(store: Store, folder: str, prefixes: ShopFiles) -> None:
    def load_corpus(_: list[str]) -> None:
        index_shop_files(store, folder, names=prefixes)
        get_corpus_table(store).compact()

    input_fingerprints = fingerprint_files(
        store.spark, folder, prefixes.products, prefixes.translations, prefixes.reviews
    )
    refresh(
        store,
        dict.fromkeys([CORPUS_TABLE, f"{CORPUS_TABLE}_rejected"], input_fingerprints),
        load_corpus,
    )


def _refresh_analytical(source: Store, target: Store) -> None:
    def sync(tables: list[str]) -> None:
        if (
            failures := sync_tables(source, target, tables)
            .filter("status = 'error'")
            .collect()
        ):
            raise RuntimeError(f"Could not sync {[row.table_name for row in failures]}")

    create_missing_replicas(source, target)
    replica_inputs = {name: fingerprint_tables(source, name) for name in ORDER_TABLES}
    run_concurrently(
        source.spark,
        lambda stage: stage(),
        [lambda: refresh(target, replica_inputs, sync), lambda: sync([INSIGHTS])],
    )
    mart_inputs = {
        name: fingerprint_tables(target, *mart.sources) for name, mart in MARTS.items()
    }
    refresh(target, mart_inputs, lambda stale_tables: write_marts(target, stale_tables))
