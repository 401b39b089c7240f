"""Queries over the agent logs: usage reports, listings, and jobs that append to the logs or update their status flags."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marketloop.functions.dates import utc_date
from marketloop.operators import logs, usage
from marketloop.plans import advisor, analyst
from marketloop.queries.corpus import CORPUS_SQL
from marketloop.queries.inputs import QueryInputs
from marketloop.sources.outbox import get_insight_outbox, get_result_outbox


def agent_interaction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the question count and the first and last query time for each agent."""
    return usage.agent_interaction_stats(QueryInputs(spark, data_dir)["agent_insights"])


def agent_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, enriched and unsynced question counts by day, agent and model."""
    return usage.agent_usage_daily(QueryInputs(spark, data_dir)["agent_insights"])


def cited_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return citation counts per document, including cited ids that are missing from the corpus."""
    inputs = QueryInputs(spark, data_dir)
    return usage.cited_documents(inputs["agent_insights"], inputs.documents())


def frequent_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the questions that each account for at least 0.5% of the log."""
    return usage.find_frequent_questions(QueryInputs(spark, data_dir)["agent_insights"])


def recent_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent insights with their sync status."""
    return logs.get_recent_insights(QueryInputs(spark, data_dir)["agent_insights"])


def recent_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent analytical results and whether a prompt has consumed each one."""
    return logs.get_recent_results(QueryInputs(spark, data_dir)["analytical_results"])


def unsynced_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 oldest unsynced insights."""
    return logs.unsynced_insights(QueryInputs(spark, data_dir)["agent_insights"])


def unconsumed_results(
    spark: SparkSession, data_dir: str, analysis_type: str = "agent_query"
) -> DataFrame:
    """Return the 100 most recent unconsumed results of ``analysis_type``, or of all types if it is an empty string."""
    return logs.get_unconsumed_results(
        QueryInputs(spark, data_dir)["analytical_results"], analysis_type
    )


def append_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the answered advisor calls to the insight log and return the new rows."""
    inputs = QueryInputs(spark, data_dir)
    store = inputs.store_with_logs()
    advisor.append_insights(store, inputs["agent_calls"])
    return get_insight_outbox(store).logged_calls()


def append_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the successful analyst calls to the result log and return the new rows."""
    inputs = QueryInputs(spark, data_dir)
    store = inputs.store_with_logs()
    analyst.append_results(store, inputs["agent_calls"])
    return get_result_outbox(store).logged_calls()


def mark_results_consumed(
    spark: SparkSession,
    data_dir: str,
    analysis_type: str = "delivery_review",
    before: date = date(2024, 12, 1),
) -> DataFrame:
    """Mark results of one type as consumed, then those created before a date; return each row's old and new flag.

    An empty batch between the two updates simulates a poll that returned no rows.
    """
    inputs = QueryInputs(spark, data_dir)
    results = inputs["analytical_results"]
    outbox = get_result_outbox(inputs.store_with_logs())
    for condition in (
        col("analysis_type") == analysis_type,
        lit(False),
        utc_date("created_at") < before,
    ):
        outbox.mark(results.filter(condition))
    return results.selectExpr("id", "consumed AS was_consumed").join(
        outbox.read().select("id", "consumed"), "id"
    )


def mark_insights_synced(
    spark: SparkSession, data_dir: str, before: date = date(2024, 12, 1)
) -> DataFrame:
    """Mark insights created before a date as synced, e.g. after a bulk copy; return each row's old and new flag."""
    inputs = QueryInputs(spark, data_dir)
    insights = inputs["agent_insights"]
    outbox = get_insight_outbox(inputs.store_with_logs())
    outbox.mark(insights.filter(utc_date("created_at") < before))
    return insights.selectExpr("id", "synced AS was_synced").join(
        outbox.read().select("id", "synced"), "id"
    )


INSIGHTS_SQL = (
    "SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM agent_insights"
)
RESULTS_SQL = "SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM analytical_results"
CALLS_SQL = "SELECT DISTINCT * REPLACE (timezone('UTC', called_at) AS called_at) FROM agent_calls"

OUTER_SPACE = r"^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$"

QUESTIONS_SQL = f"""
FROM (SELECT * REPLACE (regexp_replace(question, '{OUTER_SPACE}', '', 'g') AS question) FROM ({CALLS_SQL}))
WHERE kind = 'advisor' AND question <> ''"""

AGENT_INTERACTION_STATS_SQL = f"""
SELECT agent_name, count(*) AS total_queries, min(created_at) AS first_query, max(created_at) AS last_query
FROM ({INSIGHTS_SQL}) GROUP BY agent_name"""

AGENT_USAGE_DAILY_SQL = f"""
SELECT created_at::DATE AS usage_date, agent_name,
       if(json_type(details, '$.model') = 'VARCHAR', details ->> '$.model', 'unknown') AS model,
       count(*) AS total_queries, count(*) FILTER ((details -> '$.enriched')::VARCHAR = 'true') AS enriched_count,
       count(*) FILTER (NOT synced) AS pending_count
FROM (SELECT *, try_cast(metadata AS JSON) AS details FROM ({INSIGHTS_SQL})) GROUP BY 1, 2, 3"""

CITED_DOCUMENTS_SQL = f"""
SELECT id, count(DISTINCT insight) AS citations, count(DISTINCT agent_name) AS agents, max(created_at) AS last_cited,
       doc_type, title
FROM (SELECT id AS insight, agent_name, created_at, unnest(source_docs) AS id FROM ({INSIGHTS_SQL}))
LEFT JOIN ({CORPUS_SQL}) USING (id) WHERE id IS NOT NULL GROUP BY id, doc_type, title"""

FREQUENT_QUESTIONS_SQL = f"""
SELECT lower(regexp_replace(question, '{OUTER_SPACE}', '', 'g')) AS question, count(*) AS approx_count,
       (sum(count(*)) OVER ())::BIGINT AS total_queries
FROM agent_insights GROUP BY 1 QUALIFY approx_count >= 0.005 * total_queries"""

RECENT_INSIGHTS_SQL = f"""
SELECT id, (row_number() OVER (ORDER BY created_at DESC, id DESC))::INTEGER AS position, created_at, agent_name, synced,
       left(question, 50) AS question
FROM ({INSIGHTS_SQL}) QUALIFY position <= 20"""

RECENT_RESULTS_SQL = f"""
SELECT id, (row_number() OVER (ORDER BY created_at DESC, id DESC))::INTEGER AS position, created_at, analysis_type,
       consumed, left(result_summary, 50) AS result_summary
FROM ({RESULTS_SQL}) QUALIFY position <= 20"""

UNSYNCED_INSIGHTS_SQL = f"""
SELECT id, (row_number() OVER (ORDER BY created_at, id))::INTEGER AS position, * EXCLUDE (id, synced)
FROM ({INSIGHTS_SQL}) WHERE NOT synced QUALIFY position <= 500"""

UNCONSUMED_RESULTS_SQL = f"""
SELECT id, (row_number() OVER (ORDER BY created_at DESC, id DESC))::INTEGER AS position, * EXCLUDE (id, consumed)
FROM ({RESULTS_SQL}) WHERE NOT consumed AND analysis_type = 'agent_query' QUALIFY position <= 100"""

APPEND_INSIGHTS_SQL = f"""
SELECT call_id,
       (SELECT coalesce(max(id), 0) FROM agent_insights) + row_number() OVER (ORDER BY called_at, call_id) AS id,
       called_at AS created_at, agent_name, question, reply AS answer, []::VARCHAR[] AS source_docs,
       json_object('model', model, 'enriched', false)::VARCHAR AS metadata, false AS synced
FROM ({QUESTIONS_SQL}) WHERE reply <> ''"""

APPEND_RESULTS_SQL = f"""
SELECT call_id,
       (SELECT coalesce(max(id), 0) FROM analytical_results) + row_number() OVER (ORDER BY called_at, call_id) AS id,
       called_at AS created_at, 'agent_query' AS analysis_type,
       'Q: ' || left(question, 200) || ' | A: ' || left(reply, 500) AS result_summary,
       '{{"question":' || to_json(question) || ',"response":' || reply || '}}' AS result_data,
       coalesce(workspace, '') AS workspace, false AS consumed
FROM (SELECT *, try_cast(reply AS JSON) AS parsed FROM ({CALLS_SQL}))
WHERE kind = 'analyst' AND question <> '' AND json_type(parsed) = 'OBJECT' AND NOT json_exists(parsed, '$.error')"""

MARK_RESULTS_CONSUMED_SQL = f"""
SELECT id, r.consumed AS was_consumed,
       if(analysis_type = 'delivery_review' OR created_at < '2024-12-01', true, r.consumed) AS consumed
FROM ({RESULTS_SQL}) r"""

MARK_INSIGHTS_SYNCED_SQL = f"""
SELECT id, i.synced AS was_synced, if(created_at < '2024-12-01', true, i.synced) AS synced FROM ({INSIGHTS_SQL}) i"""
