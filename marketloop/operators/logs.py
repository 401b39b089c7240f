"""Build log entries from agent calls and query the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    desc,
    lit,
    regexp_replace,
    struct,
    substring,
    to_json,
)

from marketloop.functions.json_text import object_keys
from marketloop.functions.text import is_blank, or_default, strip, render_template
from marketloop.operators.ordering import top_n

CHRONOLOGICAL_ORDER = ("created_at", "id")

# Insight columns that are synced to the analytical store.
SYNCED_COLUMNS = ("id", "created_at", "agent_name", "question", "answer")

# Truncation lengths, in code points, for listings and for a result's one-line summary.
PREVIEW_LENGTH = 50
SUMMARY_QUESTION_LENGTH = 200
SUMMARY_REPLY_LENGTH = 500


def _newest_first_order() -> list:
    return [desc(name) for name in CHRONOLOGICAL_ORDER]


def _deduplicate_calls(calls: DataFrame) -> DataFrame:
    """Deduplicate by ``call_id``. Rows with the same id are identical, so it does not matter which is kept."""
    return calls.dropDuplicates(["call_id"])


def questions(calls: DataFrame, kind: str = "advisor") -> DataFrame:
    """Return the deduplicated calls of the given kind that have a non-blank question, with the question trimmed."""
    trimmed_calls = calls.filter(col("kind") == kind).withColumn(
        "question", strip("question")
    )
    return _deduplicate_calls(trimmed_calls.filter("question <> ''"))


def blank_questions(calls: DataFrame, kind: str = "advisor") -> DataFrame:
    """Return the calls that :func:`questions` excludes because their question is blank."""
    return _deduplicate_calls(
        calls.filter((col("kind") == kind) & is_blank(strip("question")))
    )


def build_insight_entries(answered_calls: DataFrame) -> DataFrame:
    """Build log entries for the questions that received a reply.

    ``source_docs`` and ``enriched`` are taken from the input if present.
    """
    defaults = {"source_docs": array().cast("array<string>"), "enriched": lit(False)}
    calls_with_defaults = answered_calls.select(
        "*",
        *(
            value.alias(n)
            for n, value in defaults.items()
            if n not in answered_calls.columns
        ),
    )
    return calls_with_defaults.filter("reply <> ''").select(
        "call_id",
        col("called_at").alias("created_at"),
        "agent_name",
        "question",
        col("reply").alias("answer"),
        "source_docs",
        to_json(struct("model", "enriched"), {"ignoreNullFields": "false"}).alias(
            "metadata"
        ),
    )


def build_result_entries(calls: DataFrame) -> DataFrame:
    """Build log entries for the analyst calls whose reply is a JSON object without a top-level ``error`` key."""
    analyst_calls = calls.filter("kind = 'analyst' AND question <> ''")
    successful_calls = analyst_calls.filter(
        ~array_contains(object_keys("reply"), "error")
    )
    summary = render_template(
        "Q: {question} | A: {reply}",
        question=substring("question", 1, SUMMARY_QUESTION_LENGTH),
        reply=substring("reply", 1, SUMMARY_REPLY_LENGTH),
    )
    # Embed the reply as raw text so that its numbers keep their full precision.
    json_prefix = regexp_replace(to_json(struct("question")), r"\}\z", "")
    return _deduplicate_calls(successful_calls).select(
        "call_id",
        col("called_at").alias("created_at"),
        lit("agent_query").alias("analysis_type"),
        summary.alias("result_summary"),
        render_template('{opening},"response":{reply}}}', opening=json_prefix).alias(
            "result_data"
        ),
        or_default("workspace").alias("workspace"),
    )


def get_recent_insights(insights: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most recent insights with their sync status and a preview of the question."""
    question_preview = substring("question", 1, PREVIEW_LENGTH).alias("question")
    latest_insights = top_n(insights, _newest_first_order(), limit)
    return latest_insights.select(
        "id", "position", "created_at", "agent_name", "synced", question_preview
    )


def get_recent_results(results: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most recent analytical results with their ``consumed`` flag and a preview of the summary."""
    summary_preview = substring("result_summary", 1, PREVIEW_LENGTH).alias(
        "result_summary"
    )
    latest_results = top_n(results, _newest_first_order(), limit)
    return latest_results.select(
        "id", "position", "created_at", "analysis_type", "consumed", summary_preview
    )


def unsynced_insights(insights: DataFrame, limit: int = 500) -> DataFrame:
    """Return the oldest insights that have not been synced."""
    oldest_unsynced = top_n(insights.filter("NOT synced"), CHRONOLOGICAL_ORDER, limit)
    return oldest_unsynced.select(
        "id",
        "position",
        "created_at",
        "agent_name",
        "question",
        "answer",
        "source_docs",
        "metadata",
    )


def get_unconsumed_results(
    results: DataFrame, analysis_type: str = "", limit: int = 100
) -> DataFrame:
    """Return the most recent results not yet used in a prompt, optionally filtered by ``analysis_type``."""
    unconsumed = results.filter("NOT consumed")
    if analysis_type:
        unconsumed = unconsumed.filter(col("analysis_type") == analysis_type)
    latest_results = top_n(unconsumed, _newest_first_order(), limit)
    return latest_results.select(
        "id",
        "position",
        "created_at",
        "analysis_type",
        "result_summary",
        "result_data",
        "workspace",
    )
