"""Source tables and derived DataFrames that queries read from a data directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketloop import schemas
from marketloop.operators import corpus, loading, logs, subjects
from marketloop.operators.opportunities import flatten
from marketloop.operators.postings import SearchIndex
from marketloop.session import run_concurrently
from marketloop.sources.datasets import dataset_path, read_dataset
from marketloop.sources.outbox import get_insight_outbox, get_result_outbox
from marketloop.sources.scratch import materialize
from marketloop.sources.store import Store


@dataclass(frozen=True)
class QueryInputs:
    """Access to query inputs: ``inputs[name]`` reads a source table, and the methods build derived datasets."""

    spark: SparkSession
    data_dir: str

    def __getitem__(self, name: str) -> DataFrame:
        return read_dataset(self.spark, self.data_dir, name)

    def orders(self) -> DataFrame:
        """Return the validated, deduplicated orders."""
        return loading.load_orders(self["raw_orders"])

    def valid_items(self) -> DataFrame:
        """Return valid, typed items, including orphans, for operators that do their own join to orders."""
        return loading.parse_valid_records(self["raw_order_items"], loading.ITEMS_SPEC)

    def valid_payments(self) -> DataFrame:
        """Return valid, typed payments, including orphans, for operators that do their own join to orders."""
        return loading.parse_valid_records(self["raw_payments"], loading.PAYMENTS_SPEC)

    def items(self) -> DataFrame:
        """Return the valid items that belong to a loaded order."""
        return loading.filter_by_loaded_orders(self.valid_items(), self.orders())

    def payments(self) -> DataFrame:
        """Return the valid payments that belong to a loaded order."""
        return loading.filter_by_loaded_orders(self.valid_payments(), self.orders())

    def categories(self) -> DataFrame:
        """Return the English category name for each product."""
        return corpus.translate_categories(
            self["raw_products"], self["category_translations"]
        )

    def documents(self) -> DataFrame:
        """Build the search corpus of product and review documents."""
        return corpus.build_knowledge_corpus(
            self["raw_products"], self["category_translations"], self["raw_reviews"]
        )

    def questions(self, kind: str = "advisor") -> DataFrame:
        """Return the questions sent to the given kind of agent."""
        return logs.questions(self["agent_calls"], kind).select(
            "call_id", "called_at", "question"
        )

    def searchable(self) -> tuple[DataFrame, DataFrame, SearchIndex]:
        """Return the advisor's questions, the corpus and its search index, materialized to avoid recomputation."""
        questions, documents = run_concurrently(
            self.spark, materialize, [self.questions(), self.documents()]
        )
        return questions, documents, SearchIndex.of(documents)

    def product_links(self, documents: DataFrame) -> DataFrame:
        """Link each review in the corpus to a product through the review's order."""
        return subjects.product_links(
            corpus.get_latest_reviews(self["raw_reviews"]),
            self.valid_items(),
            documents,
        )

    def opportunities(self) -> DataFrame:
        """Return the flattened CRM opportunities."""
        return flatten(self["crm_opportunities"])

    def store_with_logs(self) -> Store:
        """Create a temporary store with its insight and result outboxes seeded from the data directory."""
        store = Store.temporary(self.spark)
        outboxes = [get_insight_outbox(store), get_result_outbox(store)]
        run_concurrently(
            self.spark,
            lambda log: log.start_from(dataset_path(self.data_dir, log.name)),
            outboxes,
        )
        return store

    def write_order_tables(self, store: Store, serial_ids: bool = False) -> None:
        """Write the loaded orders, items and payments, optionally adding surrogate keys to items and payments."""
        store[loading.ORDERS_SPEC.table].replace(self.orders())
        orders = store[loading.ORDERS_SPEC.table].read()
        child_dfs = {
            loading.ITEMS_SPEC.table: self.valid_items(),
            loading.PAYMENTS_SPEC.table: self.valid_payments(),
        }

        def write_table(name: str) -> None:
            matched = loading.filter_by_loaded_orders(child_dfs[name], orders)
            store[name].replace(
                loading.with_surrogate_ids(matched)
                if serial_ids
                else matched.drop("line_no")
            )

        run_concurrently(self.spark, write_table, child_dfs)

    def write_mart_sources(self, store: Store) -> None:
        """Populate an analytical store with the three order tables and the full insight log."""
        self.write_order_tables(store)
        store["agent_insights"].adopt(
            dataset_path(self.data_dir, "agent_insights"), schemas.AGENT_INSIGHTS_SCHEMA
        )
