"""Command-line interface. Each function in ``COMMANDS`` is a subcommand whose parameters define its arguments."""

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketloop import schemas
from marketloop.operators import logs, phrases, retrieval
from marketloop.operators.answers import build_extractive_answers
from marketloop.operators.corpus import translate_categories
from marketloop.operators.keywords import build_standard_rules
from marketloop.operators.opportunities import DEFAULT_LIST_LIMIT, flatten
from marketloop.operators.retail_sample import build_product_dimension
from marketloop.plans import advisor, analyst, indexing, sales_team
from marketloop.plans.cycle import run_cycle
from marketloop.plans.document_folder import refresh_documents
from marketloop.plans.extract import extract_order_tables, reload_database
from marketloop.plans.marts import build_marts, refresh_sales_summary
from marketloop.plans.reload import reload_tables
from marketloop.plans.sample import generate_sales
from marketloop.plans.sync import sync_tables
from marketloop.queries import registry
from marketloop.session import build_session
from marketloop.sources.csv_files import read_csv
from marketloop.sources.database import Database
from marketloop.sources.datasets import create_local_df
from marketloop.sources.json_files import read_crm_pages
from marketloop.sources.landing import land_files
from marketloop.sources.outbox import get_insight_outbox, get_result_outbox
from marketloop.sources.shop_files import ShopFiles
from marketloop.sources.store import Store, count_rows_by_table
from marketloop.sources.views import read_current_tables, register_views
from marketloop.streaming.agents import ingest_calls
from marketloop.streaming.orders import load_orders
from marketloop.streaming.runner import read_stream
from marketloop.streaming.search import index_reviews
from marketloop.streaming.signals import count_signals, track_opportunities

MAX_DISPLAY_ROWS = 100
MAX_DISPLAY_WIDTH = 100

# Option value parsers, keyed by parameter type. File prefixes use the format orders=...,items=...
PARSERS = {
    int: int,
    int | None: int,
    date | None: date.fromisoformat,
    ShopFiles: lambda text: ShopFiles(
        **dict(pair.split("=") for pair in text.split(","))
    ),
}


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a registered query on a folder of Parquet tables, optionally writing the result to a new Parquet folder."""
    queries = registry.discover_queries()
    if name not in queries:
        raise SystemExit(
            f"Unknown query {name!r}. Choose from: {', '.join(sorted(queries))}"
        )
    result_df = queries[name](spark, data_dir)
    if output is not None:
        result_df.write.parquet(output)
        result_df = spark.read.parquet(output)
    return registry.sort_for_display(name, result_df)


def land(spark: SparkSession, drop_folder: str, landing_folder: str) -> DataFrame:
    """Copy a drop folder's CSV files to the raw zone."""
    return land_files(spark, drop_folder, landing_folder)


def reload(
    spark: SparkSession,
    data_folder: str,
    store: Store,
    strict: bool = False,
    names: ShopFiles = ShopFiles(),
    single_line: bool = False,
) -> DataFrame:
    """Replace the order tables from CSV files. With --single-line no cell may span lines, which saves a pass."""
    return reload_tables(store, data_folder, strict, names, multiline=not single_line)


def index(
    spark: SparkSession,
    data_folder: str,
    store: Store,
    corpus: str = indexing.CORPUS_TABLE,
    names: ShopFiles = ShopFiles(),
) -> DataFrame:
    """Upsert the product and review files into a corpus and rebuild its search index."""
    report_df = indexing.index_shop_files(store, data_folder, corpus, names)
    indexing.StoredIndex(store, corpus, positions=True).rebuild(
        indexing.get_corpus_table(store, corpus).read()
    )
    return report_df


def index_markdown(
    spark: SparkSession,
    folder: str,
    store: Store,
    corpus: str = indexing.FILE_DOCUMENTS_TABLE,
) -> DataFrame:
    """Upsert a folder of Markdown files into a corpus and rebuild its search index."""
    documents_df = indexing.index_markdown(store, folder, corpus)
    indexing.StoredIndex(store, corpus, positions=True).rebuild(documents_df)
    return documents_df.select("file_name", "title")


def refresh_markdown(
    spark: SparkSession,
    folder: str,
    store: Store,
    corpus: str = indexing.FILE_DOCUMENTS_TABLE,
) -> str:
    """Incrementally sync a corpus and its search index with a folder of Markdown files, reading only changed files."""
    read_count, skipped_count, removed_count = refresh_documents(store, folder, corpus)
    indexing.StoredIndex(store, corpus, positions=True).refresh()
    return f"{read_count} files read, {skipped_count} skipped, {removed_count} documents removed"


def search(
    spark: SparkSession,
    store: Store,
    question: str,
    corpus: str = indexing.CORPUS_TABLE,
    top: int = 10,
) -> DataFrame:
    """Find the most relevant documents for a question. Quoted words match only as an exact phrase."""
    question_df = create_local_df(
        spark, [(1, question)], "call_id bigint, question string"
    )
    search_fn = (
        phrases.phrase_hits
        if phrases.QUOTATION_MARK in question
        else retrieval.top_hits
    )
    hits_df = search_fn(indexing.StoredIndex(store, corpus).open(), question_df, top)
    results_df = hits_df.join(indexing.get_corpus_table(store, corpus).read(), "id")
    return results_df.select("hit_rank", "relevance", "title", "content").orderBy(
        "hit_rank"
    )


def answer(
    spark: SparkSession, calls: DataFrame, store: Store, quote: bool = False
) -> str:
    """Write prompts for advisor calls and log their replies. With --quote, log extractive answers from search hits."""
    documents_df = indexing.get_corpus_table(store).read()
    answer_fn = (
        (lambda prompts_df: build_extractive_answers(prompts_df, documents_df))
        if quote
        else None
    )
    logged_count = advisor.answer_questions(
        store, calls, documents_df, indexing.StoredIndex(store).open(), answer_fn
    )
    return f"{logged_count} insights logged"


def write_back(spark: SparkSession, calls: DataFrame, store: Store) -> str:
    """Log the successful analyst calls as analytical results."""
    return f"{analyst.append_results(store, calls)} results logged"


def ask(spark: SparkSession, store: Store, question: str) -> str:
    """Ask the advisor a question. The answer is extracted from the indexed corpus and logged as an insight."""
    call_df = _build_agent_call(spark, "advisor", question)
    answer(spark, call_df, store, quote=True)
    return (
        get_insight_outbox(store)
        .logged_calls()
        .join(call_df, "call_id", "left_semi")
        .first()
        .answer
    )


def analyse(
    spark: SparkSession,
    transactional: Store,
    analytical: Store,
    question: str,
    data_folder: str | None = None,
    names: ShopFiles = ShopFiles(),
) -> str:
    """Ask the analyst a question and log the result. Categories are read from the data folder's product files."""
    categories_df = (
        translate_categories(*names.read_catalogue(spark, data_folder))
        if data_folder
        else None
    )
    call_df = _build_agent_call(spark, "analyst", question)
    return (
        analyst.answer_and_write_back(transactional, analytical, call_df, categories_df)
        .first()
        .answer
    )


def _build_agent_call(spark: SparkSession, agent_type: str, question: str) -> DataFrame:
    if not question.strip():
        raise SystemExit("The question is blank")
    row = (
        time.time_ns(),
        datetime.now(timezone.utc),
        agent_type,
        "command-line",
        question,
        None,
        None,
        None,
    )
    return create_local_df(spark, [row], schemas.AGENT_CALLS_SCHEMA)


def recent_insights(spark: SparkSession, store: Store, limit: int = 20) -> DataFrame:
    """Show the most recent insights."""
    return logs.get_recent_insights(get_insight_outbox(store).read(), limit)


def recent_results(spark: SparkSession, store: Store, limit: int = 20) -> DataFrame:
    """Show the most recent analytical results."""
    return logs.get_recent_results(get_result_outbox(store).read(), limit)


def sync(
    spark: SparkSession, source: Store, target: Store, tables: Sequence[str] = ()
) -> DataFrame:
    """Copy transactional tables into the analytical store."""
    return sync_tables(source, target, tables)


def extract(
    spark: SparkSession, jdbc_url: str, store: Store, connections: int = 8
) -> DataFrame:
    """Snapshot the order tables of a relational database."""
    return extract_order_tables(Database(jdbc_url, connections=connections), store)


def load_database(
    spark: SparkSession, store: Store, jdbc_url: str, connections: int = 8
) -> DataFrame:
    """Reload the order tables of a relational database from the store, keeping key constraints enforced."""
    return reload_database(Database(jdbc_url, connections=connections), store)


def marts(spark: SparkSession, store: Store) -> DataFrame:
    """Rebuild the six data mart tables."""
    return build_marts(store)


def refresh(spark: SparkSession, delivery_folder: str, store: Store) -> DataFrame:
    """Incrementally merge a folder of item CSV files into the sales summary. The files need a line_no column."""
    raw_df = read_csv(spark, delivery_folder)
    return refresh_sales_summary(
        store, raw_df.withColumn("line_no", raw_df["line_no"].cast("bigint"))
    )


def tables(spark: SparkSession, store: Store) -> DataFrame | str:
    """List a store's tables with their row counts."""
    current_tables = read_current_tables(store)
    return (
        count_rows_by_table(current_tables)
        if current_tables
        else "The store has no tables"
    )


def sql(spark: SparkSession, store: Store, statement: str) -> DataFrame:
    """Run Spark SQL over a store's tables."""
    register_views(store)
    return spark.sql(statement)


def cycle(
    spark: SparkSession,
    data_folder: str,
    calls: DataFrame,
    transactional: Store,
    analytical: Store,
    cycle_no: int = 1,
    names: ShopFiles = ShopFiles(),
    single_line: bool = False,
) -> DataFrame:
    """Run the full pipeline, from shop files to the results used by the next question, rebuilding only what changed."""
    return run_cycle(
        transactional,
        analytical,
        data_folder,
        calls,
        cycle_no,
        names,
        multiline=not single_line,
    )


def sample(
    spark: SparkSession,
    products: DataFrame,
    key: str,
    store: Store,
    size: int = 1000,
    days: int = 90,
    end_date: date | None = None,
    seed: int = 42,
) -> DataFrame:
    """Generate and store sample sales from a products table with a key column, name, category and base_price."""
    return generate_sales(
        store, build_product_dimension(products, key), size, days, end_date, seed
    )


def opportunities(
    spark: SparkSession,
    pages: str,
    out: str,
    status: str = "open",
    accounts: Sequence[str] = (),
    top: int = DEFAULT_LIST_LIMIT,
) -> sales_team.Export:
    """Export the first --top opportunities with the given status from a folder of CRM pages."""
    return sales_team.export_opportunities(
        _load_crm_pages(spark, pages), out, status, accounts, top
    )


def rules(
    spark: SparkSession,
    out: str,
    rivals: Sequence[str] = (),
    rival_products: Sequence[str] = (),
) -> DataFrame:
    """Write the standard signal rules with your own competitors as a Parquet table, to edit and pass as --rules."""
    rules_df = build_standard_rules(spark, rivals, rival_products)
    rules_df.coalesce(1).write.parquet(out)
    return rules_df


def signals(
    spark: SparkSession,
    out: str,
    pages: str | None = None,
    texts: DataFrame | None = None,
    rivals: Sequence[str] = (),
    rules: DataFrame | None = None,
) -> sales_team.Export:
    """Export the signal report for CRM pages, work texts or both."""
    opportunities_df = _load_crm_pages(spark, pages) if pages else None
    return sales_team.export_signal_report(
        _resolve_rules(spark, rivals, rules), out, opportunities_df, texts
    )


def digest(
    spark: SparkSession,
    pages: str,
    out: str,
    day: date | None = None,
    rivals: Sequence[str] = (),
    rules: DataFrame | None = None,
) -> sales_team.Export:
    """Export the daily digest for a folder of CRM pages."""
    return sales_team.export_daily_digest(
        _load_crm_pages(spark, pages), _resolve_rules(spark, rivals, rules), out, day
    )


def stream(
    spark: SparkSession,
    table: str,
    folder: str,
    store: Store,
    every: str | None = None,
    rivals: Sequence[str] = (),
    rules: DataFrame | None = None,
    keep_versions: int | None = None,
) -> str:
    """Ingest a table's new Parquet files from a folder, either once or at the trigger interval set by --every."""
    rules = _resolve_rules(spark, rivals, rules)
    store = Store(spark, store.folder, keep_versions)
    jobs = {
        "agent_calls": ingest_calls,
        "raw_orders": load_orders,
        "raw_reviews": index_reviews,
        "work_texts": partial(count_signals, rules=rules),
        "crm_opportunities": partial(track_opportunities, rules=rules),
    }
    if table not in jobs:
        raise SystemExit(f"No stream for {table!r}. Choose from: {', '.join(jobs)}")
    jobs[table](
        read_stream(spark, folder, table), store, every=every
    ).awaitTermination()
    return f"{table} is up to date"


def _resolve_rules(
    spark: SparkSession, rivals: Sequence[str], table: DataFrame | None
) -> DataFrame:
    if table is not None and rivals:
        raise SystemExit(
            "A rule table names its own rivals, so give either --rules or --rivals"
        )
    return build_standard_rules(spark, rivals) if table is None else table


def _load_crm_pages(spark: SparkSession, folder: str) -> DataFrame:
    return flatten(read_crm_pages(spark, folder, page_per_file=True, numbered=False))


COMMANDS = (
    query,
    land,
    reload,
    index,
    index_markdown,
    refresh_markdown,
    search,
    answer,
    write_back,
    ask,
    analyse,
    recent_insights,
    recent_results,
    sync,
    extract,
    load_database,
    marts,
    refresh,
    tables,
    sql,
    cycle,
    sample,
    opportunities,
    rules,
    signals,
    digest,
    stream,
)


def _get_command_parameters(command: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(command).parameters.values())[1:]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "marketloop", description="Stores are folders; other tables are Parquet paths."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for parameter in _get_command_parameters(command):
            flag = "--" + parameter.name.replace("_", "-")
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            elif parameter.annotation is bool:
                subparser.add_argument(flag, action="store_true")
            elif parameter.annotation == Sequence[str]:
                subparser.add_argument(flag, nargs="+", default=parameter.default)
            else:
                subparser.add_argument(
                    flag,
                    type=PARSERS.get(parameter.annotation, str),
                    default=parameter.default,
                )
    return parser


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, value: object
) -> object:
    if parameter.annotation is Store:
        return Store(spark, value)
    if value is not None and parameter.annotation in (DataFrame, DataFrame | None):
        return spark.read.parquet(value)
    return value


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its result."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("marketloop").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    command = args["command"]
    result = command(
        spark,
        *(
            _resolve_argument(spark, parameter, args[parameter.name])
            for parameter in _get_command_parameters(command)
        ),
    )
    if isinstance(result, sales_team.Export):
        print(f"Written to {result.folder}")
        result = result.rows
    if isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, MAX_DISPLAY_WIDTH)
    else:
        print(result)
