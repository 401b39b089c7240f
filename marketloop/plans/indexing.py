"""Maintain the search corpus and its inverted index in a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, expr, lit

from marketloop.operators import corpus
from marketloop.operators.postings import SearchIndex, term_counts, term_places
from marketloop.operators.spreading import (
    repartition_large_input,
    repartition_small_input,
)
from marketloop.plans import freshness
from marketloop.sources.bucketed import ROWS_PER_BUCKET, BucketedSnapshot
from marketloop.sources.csv_files import read_records
from marketloop.sources.datasets import create_local_df
from marketloop.sources.keyed import KeyedTable
from marketloop.sources.markdown import read_markdown
from marketloop.sources.shop_files import ShopFiles
from marketloop.sources.store import Store
from marketloop.sources.totals import update_totals

CORPUS_TABLE = "corpus"
FILE_DOCUMENTS_TABLE = "file_documents"

# Target size of a sort task, in bytes of input text or in stored postings. Spark would size tasks by compressed
# bytes, but postings are about 100x larger in memory.
TEXT_BYTES_PER_TASK = 8 << 20
POSTINGS_PER_TASK = 1_000_000

# Broadcast the uploaded document ids up to this count to avoid shuffling the stored postings.
MAX_BROADCAST_IDS = 250_000


def get_corpus_table(store: Store, name: str = CORPUS_TABLE) -> KeyedTable:
    """Return the document table, keyed by ``id`` so that an upsert replaces any document with the same id."""
    return KeyedTable(store[name], "id")


def index_shop_files(
    store: Store,
    input_folder: str,
    name: str = CORPUS_TABLE,
    names: ShopFiles = ShopFiles(),
) -> DataFrame:
    """Upsert the product and review files into a corpus and return document counts by type.

    The translation file is optional. Reviews with an invalid score are quarantined in ``<name>_rejected``.
    """
    spark = store.spark
    products, translations = names.read_catalogue(spark, input_folder)
    reviews = read_records(spark, input_folder, names.reviews)

    corpus_table = get_corpus_table(store, name)
    product_count = corpus_table.upsert(
        corpus.product_documents(products, translations, f"{names.products}.csv")
    )
    review_count = corpus_table.upsert(
        corpus.review_documents(reviews, f"{names.reviews}.csv")
    )
    rejected_count = store[f"{name}_rejected"].replace(
        corpus.get_invalid_score_reviews(reviews)
    )
    report = [("product", product_count, 0), ("review", review_count, rejected_count)]
    return create_local_df(
        spark, report, "doc_type string, documents bigint, rejected bigint"
    )


def upsert_documents(
    store: Store, updates: DataFrame, name: str = CORPUS_TABLE
) -> DataFrame:
    """Upsert documents with unique ids in a single write and return the corpus with each document's ``change`` status."""
    corpus_table = get_corpus_table(store, name)
    existing = corpus_table.read() if store[name].exists() else updates.limit(0)
    corpus_table.upsert(updates)
    return corpus.with_upsert_status(corpus_table.read(), existing, updates)


def index_markdown(
    store: Store, folder: str, name: str = FILE_DOCUMENTS_TABLE
) -> DataFrame:
    """Upsert a folder's Markdown files into a document table and return that table.

    The documents are rebalanced before the write so that many small inputs do not produce many small output files.
    """
    corpus_table = get_corpus_table(store, name)
    corpus_table.upsert(read_markdown(store.spark, folder).hint("rebalance"))
    return corpus_table.read()


def bucket_documents(
    store: Store,
    documents: DataFrame,
    name: str = CORPUS_TABLE,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> BucketedSnapshot:
    """Write the corpus to ``<name>_buckets``, bucketed by id so that search hits can be fetched without a full scan."""
    return BucketedSnapshot.write(
        store[f"{name}_buckets"], documents, "id", rows_per_bucket
    )


class StoredIndex:
    """A persisted inverted index that supports incremental updates.

    Postings are stored in an append-only ledger. In a single write, an upload appends its documents' new postings with
    ``sign`` 1 and retracts their previous postings with ``sign`` -1, so the vocabulary is a running sum over the ledger.
    Each document also has one entry with a null term, so that documents without any terms are still counted.
    Every file is sorted by term, so a search for a few terms reads only the matching pages.

    With ``positions``, a rebuild also stores the term positions that phrase queries need, in a separate column that
    other searches do not read. Once an index has positions, later uploads and rebuilds preserve them.
    """

    def __init__(self, store: Store, name: str = CORPUS_TABLE, positions: bool = False):
        self.store = store
        self.name = name
        self.positions = positions
        self.tables = [
            f"{name}_{suffix}" for suffix in ("postings", "vocabulary", "statistics")
        ]
        self.ledger, self.vocabulary, self.statistics = (
            store[table] for table in self.tables
        )

    def rebuild(self, documents: DataFrame) -> SearchIndex:
        """Rebuild the index from these documents only, discarding the history of earlier uploads."""
        entries = self._entries(
            documents, _get_corpus_size(documents).text_bytes, self.positions
        )
        self.ledger.replace(entries.sortWithinPartitions("term"))
        return self._summed()

    def refresh(self) -> SearchIndex:
        """Rebuild the index from the corpus table of the same name, unless it is already up to date."""
        fingerprints = dict.fromkeys(
            self.tables, freshness.fingerprint_tables(self.store, self.name)
        )
        freshness.refresh(
            self.store,
            fingerprints,
            lambda _: self.rebuild(get_corpus_table(self.store, self.name).read()),
        )
        return self.open()

    def upload(self, documents: DataFrame) -> SearchIndex:
        """Incrementally index new and updated documents, which must have unique ids."""
        if not self.ledger.exists():
            return self.rebuild(documents)
        (document_count, text_bytes), live_entries, ids = (
            _get_corpus_size(documents),
            self._live(),
            documents.select("id"),
        )
        if document_count <= MAX_BROADCAST_IDS:
            ids = broadcast(ids)
        else:
            live_entries = repartition_large_input(
                live_entries, "id", self.ledger.row_count() / POSTINGS_PER_TASK
            )
        retractions = live_entries.join(ids, "id", "left_semi").withColumn(
            "sign", lit(-1)
        )
        self.ledger.append(
            self._entries(documents, text_bytes)
            .unionByName(retractions)
            .sortWithinPartitions("term")
        )
        return self._summed()

    def open(self) -> SearchIndex:
        """Load the stored index for searching."""
        document_count, mean_length = self.statistics.read().first()
        postings = self._live().filter("term IS NOT NULL").drop("upload_no", "sign")
        vocabulary = self.vocabulary.read().filter("term IS NOT NULL")
        return SearchIndex(
            postings, vocabulary, document_count, mean_length, sorted_by_term=True
        )

    def _entries(
        self, documents: DataFrame, text_bytes: int, positions: bool = False
    ) -> DataFrame:
        positions = positions or (
            self.ledger.exists() and "places" in self.ledger.read([]).columns
        )
        repartitioned = repartition_large_input(
            repartition_small_input(documents, "id"),
            "id",
            text_bytes / TEXT_BYTES_PER_TASK,
        )
        postings = (term_places if positions else term_counts)(repartitioned)
        entries = postings.unionByName(documents.select("id"), allowMissingColumns=True)
        return entries.selectExpr(
            "*", f"{self.ledger.version().number + 1}L AS upload_no", "1 AS sign"
        )

    def _live(self) -> DataFrame:
        parts = list(self.ledger.version().parts)
        additions = self.ledger.read(parts).filter("sign = 1")
        if len(parts) == 1:
            return additions
        retractions = self.ledger.read(parts[1:]).filter("sign = -1 AND term IS NULL")
        return additions.join(retractions, ["id", "upload_no"], "left_anti").select(
            additions.columns
        )

    def _summed(self) -> SearchIndex:
        def sum_frequencies(entries: DataFrame) -> DataFrame:
            return entries.groupBy("term").agg(
                expr("sum(sign) AS df"), expr("sum(sign * tf) AS total_tf")
            )

        update_totals(
            self.vocabulary,
            self.ledger,
            ["term"],
            sum_frequencies,
            lambda terms: terms.filter("df > 0"),
        )
        doc_count_expr = "sum(df) FILTER (WHERE term IS NULL)"
        corpus_stats = self.vocabulary.read().selectExpr(
            f"coalesce({doc_count_expr}, 0) AS document_count",
            f"coalesce(sum(total_tf) / {doc_count_expr}, 0) AS mean_length",
        )
        self.statistics.replace(corpus_stats)
        return self.open()


def _get_corpus_size(documents: DataFrame) -> Row:
    text_bytes_expr = (
        "nvl(sum(octet_length(concat_ws(' ', title, content))), 0) AS text_bytes"
    )
    return documents.selectExpr("count(*) AS documents", text_bytes_expr).first()
