"""Agent usage metrics computed from the insight log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    from_json,
    lower,
    when,
    xxhash64,
)

from marketloop.functions.dates import utc_date
from marketloop.functions.json_text import object_keys, variant_value_of_type
from marketloop.functions.text import or_default, strip


def agent_interaction_stats(insights: DataFrame) -> DataFrame:
    """Return the query count and the first and last query time per agent."""
    return insights.groupBy("agent_name").agg(
        count("*").alias("total_queries"),
        F.min("created_at").alias("first_query"),
        F.max("created_at").alias("last_query"),
    )


def agent_usage_daily(insights: DataFrame) -> DataFrame:
    """Count total, enriched and unsynced queries per UTC day, agent and model.

    Rows are pre-aggregated by metadata string, so each JSON value is parsed once per day and agent, not once per row.
    """
    by_metadata = insights.groupBy(
        utc_date("created_at").alias("usage_date"), "agent_name", "metadata"
    )
    counts = by_metadata.agg(
        expr("count(*) AS queries"), expr("count_if(NOT synced) AS pending")
    )
    parsed_metadata = when(
        object_keys("metadata").isNotNull(),
        from_json("metadata", "model variant, enriched variant"),
    )
    parsed_df = counts.withColumn("details", parsed_metadata).withColumns(
        {
            "model": or_default(
                variant_value_of_type("details.model", "string"), "unknown"
            ),
            "enriched": variant_value_of_type("details.enriched", "boolean"),
        }
    )
    return parsed_df.groupBy("usage_date", "agent_name", "model").agg(
        expr("sum(queries) AS total_queries"),
        expr("sum(if(enriched, queries, 0)) AS enriched_count"),
        expr("sum(pending) AS pending_count"),
    )


def cited_documents(insights: DataFrame, documents: DataFrame) -> DataFrame:
    """Return citation counts and the last citation time per document. Unmatched document ids have a null title."""
    citations = insights.selectExpr(
        "explode(array_distinct(source_docs)) AS id", "agent_name", "created_at"
    )
    by_document = citations.filter("id IS NOT NULL").groupBy("id")
    counts = by_document.agg(
        count("*").alias("citations"),
        count_distinct("agent_name").alias("agents"),
        F.max("created_at").alias("last_cited"),
    )
    return counts.join(documents.select("id", "doc_type", "title"), "id", "left")


def find_frequent_questions(
    insights: DataFrame, inverse_support: int = 200
) -> DataFrame:
    """Return questions that make up at least ``1 / inverse_support`` of rows, ignoring case and surrounding whitespace.

    A fixed-size frequent-items sketch selects candidates with no false negatives. Only those candidates are
    then counted exactly, so the long tail of rare questions is never shuffled.
    """
    questions = insights.select(lower(strip("question")).alias("question")).withColumn(
        "key", xxhash64("question")
    )
    [candidate_keys] = questions.freqItems(["key"], 1 / (inverse_support + 1)).first()
    counts = (
        questions.filter(col("key").isin(candidate_keys))
        .groupBy("question")
        .agg(count("*").alias("approx_count"))
    )
    total_queries = insights.agg(count("*")).scalar()
    return counts.withColumn("total_queries", total_queries).filter(
        col("approx_count") * inverse_support >= col("total_queries")
    )
