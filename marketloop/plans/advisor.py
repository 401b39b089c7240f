"""Advisor jobs: build prompts from questions and append the answers to the insight log.

Each job writes its output before updating status flags, and skips calls that are already in its output.
Rerunning an interrupted job therefore completes the remaining work without creating duplicates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from marketloop.operators import logs, prompts
from marketloop.operators.postings import SearchIndex
from marketloop.operators.retrieval import top_hits
from marketloop.session import run_concurrently
from marketloop.sources.datasets import create_local_df
from marketloop.sources.outbox import Outbox, get_insight_outbox, get_result_outbox
from marketloop.sources.scratch import materialize
from marketloop.sources.store import Store, Table

PROMPTS_TABLE = "prompts"
ENRICHMENT_BLOCKS_TABLE = "enrichment_blocks"
NEXT_ENRICHMENT_TABLE = "next_enrichment"
BLANK_QUESTIONS_TABLE = "blank_questions"

# Tables whose rows consume analytical results.
CONSUMER_TABLES = (PROMPTS_TABLE, ENRICHMENT_BLOCKS_TABLE, NEXT_ENRICHMENT_TABLE)

CALL_COLUMNS = ("call_id", "called_at", "agent_name", "model", "question")


def append_insights(store: Store, calls: DataFrame) -> int:
    """Log the advisor calls that have a question and a reply, and return the number of new entries."""
    return get_insight_outbox(store).append(
        logs.build_insight_entries(logs.questions(calls))
    )


def build_grounded_prompts(
    questions: DataFrame,
    documents: DataFrame,
    index: SearchIndex,
    pending_results: DataFrame,
) -> DataFrame:
    """Add each question's ``prompt``, the ``source_docs`` and ``result_ids`` it uses, and the ``enriched`` flag."""
    steps = [
        lambda: top_hits(index, questions),
        lambda: prompts.enrichment_blocks(questions, pending_results),
    ]
    hits, blocks = run_concurrently(questions.sparkSession, lambda step: step(), steps)
    return prompts.with_prompt(
        prompts.with_context(questions, hits, documents), blocks
    ).drop("context", "hit_count")


def consume_results(store: Store, questions: DataFrame) -> DataFrame:
    """Assign each new question an enrichment block of pending results, and return all stored blocks."""
    return _consume_into(
        store, ENRICHMENT_BLOCKS_TABLE, questions, prompts.enrichment_blocks
    )


def reserve_next_enrichment(store: Store, cycle_no: int) -> DataFrame:
    """Consume the latest results for the first question after a cycle, once per cycle, and return their block."""
    next_question = create_local_df(
        store.spark, [(cycle_no, None)], "call_id bigint, called_at timestamp"
    )
    blocks = _consume_into(
        store, NEXT_ENRICHMENT_TABLE, next_question, prompts.enrichment_blocks
    )
    return blocks.filter(f"call_id = {cycle_no}")


def answer_questions(
    store: Store,
    calls: DataFrame,
    documents: DataFrame,
    index: SearchIndex | None = None,
    respond: Callable[[DataFrame], DataFrame] | None = None,
) -> int:
    """Write a prompt for every advisor question, log the answers as insights, and return the number of new insights.

    ``respond`` maps prompts to ``call_id`` and ``reply``; if it is omitted, the replies recorded in ``calls`` are
    used. If ``index`` is omitted, one is built from ``documents`` on demand.
    """
    questions = materialize(logs.questions(calls))
    insight_outbox = get_insight_outbox(store)
    store[BLANK_QUESTIONS_TABLE].append_missing(logs.blank_questions(calls), "call_id")

    def build_prompts(
        new_questions: DataFrame, pending_results: DataFrame
    ) -> DataFrame:
        return build_grounded_prompts(
            new_questions,
            documents,
            index or SearchIndex.of(documents),
            pending_results,
        )

    stored_prompts = _consume_into(
        store, PROMPTS_TABLE, questions.select(*CALL_COLUMNS), build_prompts
    )
    unlogged_prompts = insight_outbox.log.missing(
        stored_prompts.join(questions, "call_id", "left_semi"), "call_id"
    )
    replies = respond(unlogged_prompts) if respond else questions
    return insight_outbox.append(
        logs.build_insight_entries(
            unlogged_prompts.join(replies.select("call_id", "reply"), "call_id")
        )
    )


def _consume_into(
    store: Store,
    table_name: str,
    questions: DataFrame,
    build_rows: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Append ``build_rows(new questions, pending results)`` to a table, mark its results consumed, and return the table.

    Any consumer may have been interrupted between writing its rows and marking its results, so those are marked first.
    """
    result_outbox = get_result_outbox(store)
    table = store[table_name]
    for consumer_table in CONSUMER_TABLES:
        _mark_last_write_consumed(store[consumer_table], result_outbox)
    new_questions = table.missing(questions, "call_id")
    if not (table.exists() and new_questions.isEmpty()) and table.append(
        build_rows(new_questions, result_outbox.pending())
    ):
        _mark_last_write_consumed(table, result_outbox)
    return table.read()


def _mark_last_write_consumed(table: Table, result_outbox: Outbox) -> None:
    if parts := list(table.version().parts):
        result_outbox.mark(
            table.read(parts[-1:]).selectExpr("explode(result_ids) AS id")
        )
