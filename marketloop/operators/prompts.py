"""Build model prompts from search hits, recent analytical results and the question."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    collect_list,
    desc,
    expr,
    sort_array,
    struct,
)

from marketloop.functions.text import or_default, render_template
from marketloop.operators.joins import lookup_join
from marketloop.operators.ordering import with_row_number

# Templates for the prompt and its sections.
HIT_TEMPLATE = "[{doc_type}] {title} | category={category} | score={score}\n{content}"
HIT_SEPARATOR = "\n---\n"
NO_HITS_MESSAGE = "No relevant documents found."
RESULT_LINE_TEMPLATE = "- [{analysis_type}] {result_summary}\n"
ENRICHMENT_TEMPLATE = "\n\nRecent analytical insights:\n{lines}"
PROMPT_TEMPLATE = "## Search Results (Knowledge Base)\n\n{context}\n\n{block}## User Question\n\n{question}"

RESULTS_PER_QUESTION = 5


def _collect_sorted(order_by: str) -> Column:
    """Collect a group's ``id`` and ``text`` into a sorted array. Groups are small: one question's hits or results."""
    return sort_array(collect_list(struct(order_by, "id", "text"))).alias("_listed")


def with_context(
    questions: DataFrame, hits: DataFrame, documents: DataFrame
) -> DataFrame:
    """Add each question's ``hit_count``, its hits as ``context`` text, and their ids as ``source_docs``."""
    rendered_documents = documents.select(
        "id",
        render_template(
            HIT_TEMPLATE, score=expr("string(cast(score AS decimal(38, 1)))")
        ).alias("text"),
    )
    hits_per_question = (
        lookup_join(hits, rendered_documents, "id")
        .groupBy("call_id")
        .agg(_collect_sorted("hit_rank"))
    )
    return questions.join(hits_per_question, "call_id", "left").select(
        *questions.columns,
        or_default(array_size("_listed"), 0).alias("hit_count"),
        or_default(array_join("_listed.text", HIT_SEPARATOR), NO_HITS_MESSAGE).alias(
            "context"
        ),
        coalesce("_listed.id", array()).alias("source_docs"),
    )


def enrichment_blocks(
    questions: DataFrame, pending: DataFrame, each: int = RESULTS_PER_QUESTION
) -> DataFrame:
    """Assign pending results to questions, returning ``call_id``, ``result_ids`` and the rendered text ``block``.

    Results are assigned newest first in batches of ``each``, starting with the earliest question, until none
    remain. Numbering both sides lets this sequential assignment run as a join.
    """
    numbered_questions = with_row_number(
        questions.select("call_id", "called_at"), ["called_at", "call_id"], "turn"
    )
    result_lines = pending.select(
        "id", "created_at", render_template(RESULT_LINE_TEMPLATE).alias("text")
    )
    numbered_results = with_row_number(result_lines, [desc("created_at"), desc("id")])
    result_batches = numbered_results.groupBy(
        expr(f"(position - 1) DIV {each} + 1 AS turn")
    ).agg(_collect_sorted("position"))
    return numbered_questions.join(result_batches, "turn", "left").select(
        "call_id",
        coalesce("_listed.id", array()).alias("result_ids"),
        or_default(
            render_template(ENRICHMENT_TEMPLATE, lines=array_join("_listed.text", ""))
        ).alias("block"),
    )


def with_prompt(contexts: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join the output of :func:`with_context` to its enrichment blocks and add the ``prompt`` and ``enriched`` flag."""
    return contexts.join(blocks, "call_id").withColumns(
        {"prompt": render_template(PROMPT_TEMPLATE), "enriched": expr("block <> ''")}
    )
