"""Queries that build prompts and generate answers to user questions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json

from marketloop.operators.analyst import answer_business_questions
from marketloop.operators.answers import (
    LanguageModel,
    generate_cited_answers,
    build_extractive_answers,
)
from marketloop.plans import advisor, analyst
from marketloop.queries.agents import APPEND_INSIGHTS_SQL, QUESTIONS_SQL
from marketloop.queries.corpus import TRANSLATE_CATEGORIES_SQL
from marketloop.queries.delivery import DELIVERY_TREND_SQL
from marketloop.queries.inputs import QueryInputs
from marketloop.queries.loading import LOAD_PAYMENTS_SQL
from marketloop.queries.sales import SOLD_UNITS_SQL, TOP_SELLERS_SQL
from marketloop.queries.search import SEARCH_CONTEXT_SQL, SEARCH_TOPK_SQL
from marketloop.session import run_concurrently
from marketloop.sources.outbox import get_insight_outbox, get_result_outbox
from marketloop.sources.scratch import materialize
from marketloop.sources.store import Store


def enrichment_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign up to five pending results per question, consuming each once, and return the stored enrichment blocks."""
    inputs = QueryInputs(spark, data_dir)
    return advisor.consume_results(inputs.store_with_logs(), inputs.questions())


def grounded_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an LLM prompt for each question from its search context, enrichment block and question text."""
    inputs = QueryInputs(spark, data_dir)
    prompts = advisor.build_grounded_prompts(
        *inputs.searchable(), inputs["analytical_results"].filter("NOT consumed")
    )
    return prompts.select("call_id", "question", "prompt", "enriched")


def answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the advisor using each call's recorded reply as its answer, and return the logged insights."""
    inputs = QueryInputs(spark, data_dir)
    store = inputs.store_with_logs()
    advisor.answer_questions(
        store, inputs["agent_calls"], materialize(inputs.documents())
    )
    insights = get_insight_outbox(store).logged_calls()
    parsed = insights.withColumn(
        "metadata", from_json("metadata", "model string, enriched boolean")
    )
    return parsed.select(
        ["metadata.*" if name == "metadata" else name for name in insights.columns]
    )


def generate_answers(
    spark: SparkSession,
    data_dir: str,
    connect: Callable[[], LanguageModel] | None = None,
    tasks: int = 8,
) -> DataFrame:
    """Generate an answer for each grounded prompt and return it with the documents it cites.

    ``connect`` creates a language model client in each of ``tasks`` Spark tasks. If it is omitted, the answers are
    extracted from the search hits.
    """
    inputs = QueryInputs(spark, data_dir)
    questions, documents, index = inputs.searchable()
    pending_results = inputs["analytical_results"].filter("NOT consumed")
    prompts = materialize(
        advisor.build_grounded_prompts(questions, documents, index, pending_results)
    )
    replies = (
        generate_cited_answers(prompts, connect, tasks)
        if connect
        else build_extractive_answers(prompts, documents)
    )
    answered = prompts.join(replies, "call_id")
    return answered.selectExpr(
        "call_id", "question", "reply AS answer", "cited_docs", "enriched"
    )


def answer_analytics_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the analyst agent's business questions, persist the answers, and return their figures by label."""
    inputs = QueryInputs(spark, data_dir)
    store = Store.temporary(spark)
    tables = [inputs.questions("analyst"), inputs.orders(), inputs.categories()]
    questions, orders, categories = run_concurrently(spark, materialize, tables)
    answers = answer_business_questions(
        questions,
        orders,
        inputs.valid_items(),
        inputs.valid_payments(),
        categories,
        inputs["agent_insights"],
    )
    analyst.store_answers(store, answers)
    return (
        store[analyst.FIGURES_TABLE]
        .read()
        .select("call_id", "status", "label", "figure")
    )


def write_back_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the analyst's questions from the tables instead of recorded replies, and return the logged results."""
    inputs = QueryInputs(spark, data_dir)
    analytical_store = Store.temporary(spark)
    transactional_store = inputs.store_with_logs()
    inputs.write_mart_sources(analytical_store)
    analyst.answer_and_write_back(
        transactional_store,
        analytical_store,
        inputs["agent_calls"],
        inputs.categories(),
    )
    return get_result_outbox(transactional_store).logged_calls()


ENRICHMENT_BLOCK_SQL = rf"""
SELECT call_id, coalesce(list(id ORDER BY place) FILTER (id IS NOT NULL), []) AS result_ids,
       coalesce(E'\n\nRecent analytical insights:\n'
                || string_agg('- [' || analysis_type || '] ' || result_summary || E'\n', '' ORDER BY place),
                '') AS block
FROM (SELECT call_id, row_number() OVER (ORDER BY called_at, call_id) AS turn FROM ({QUESTIONS_SQL}))
LEFT JOIN (SELECT *, row_number() OVER (ORDER BY created_at DESC, id DESC) AS place
           FROM analytical_results WHERE NOT consumed) ON place BETWEEN 5 * turn - 4 AND 5 * turn
GROUP BY call_id"""

GROUNDED_PROMPTS_SQL = rf"""
SELECT call_id, question,
       printf(E'## Search Results (Knowledge Base)\n\n%s\n\n%s## User Question\n\n%s',
              context, block, question) AS prompt,
       block <> '' AS enriched
FROM ({QUESTIONS_SQL}) JOIN ({SEARCH_CONTEXT_SQL}) USING (call_id) JOIN ({ENRICHMENT_BLOCK_SQL}) USING (call_id)"""

ANSWER_QUESTIONS_SQL = f"""
SELECT call_id, id, created_at, agent_name, question, answer, coalesce(hit_ids, []) AS source_docs,
       metadata ->> 'model' AS model, block <> '' AS enriched, synced
FROM ({APPEND_INSIGHTS_SQL}) JOIN ({ENRICHMENT_BLOCK_SQL}) USING (call_id)
LEFT JOIN (SELECT call_id, list(id ORDER BY hit_rank) AS hit_ids FROM ({SEARCH_TOPK_SQL}) GROUP BY 1) USING (call_id)"""

STANDARD_QUESTION_FIGURES_SQL = rf"""
WITH asked AS (SELECT call_id, lower(question) AS text FROM ({QUESTIONS_SQL.replace("'advisor'", "'analyst'")})),
     forms AS MATERIALIZED (
         SELECT call_id, try_cast(regexp_extract(text, '[0-9]+') AS DOUBLE) AS n,
                text[strpos(text, ' for') + 5:] AS tail,
                CASE WHEN regexp_matches(text, '^how did on-time delivery change over the last [0-9]+ months') THEN 1
                     WHEN regexp_matches(text, '^which [0-9]+ sellers earn most') THEN 2
                     WHEN regexp_matches(text, '^what share of payments uses more than [0-9]+ instalments') THEN 3
                     WHEN regexp_matches(text, '^show weekly revenue for\b') THEN 4
                     WHEN regexp_matches(text, '^is freight rising for\b') THEN 5 END AS form
         FROM asked WHERE form > 0),
     named AS (SELECT product_id, replace(lower(category), '_', ' ') AS name FROM ({TRANSLATE_CATEGORIES_SQL})),
     subjects AS (SELECT call_id, form, arg_max(name, length(name)) AS name
                  FROM forms, (SELECT DISTINCT name FROM named)
                  WHERE form >= 4 AND name <> '' AND starts_with(tail, name)
                        AND NOT regexp_matches(tail[length(name) + 1], '[\pL\pN]') GROUP BY ALL),
     figures AS (
         SELECT call_id, month AS label, on_time_pct AS figure FROM forms, ({DELIVERY_TREND_SQL}) WHERE form = 1
         QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY month DESC) <= n
         UNION ALL SELECT call_id, seller_id, total_revenue FROM forms, ({TOP_SELLERS_SQL}) WHERE form = 2
         QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY total_revenue DESC, seller_id) <= n
         UNION ALL SELECT call_id, 'share', 100 * count(*) FILTER (payment_installments > n) / count(*)
         FROM forms, ({LOAD_PAYMENTS_SQL}) WHERE form = 3 GROUP BY 1
         UNION ALL SELECT call_id,
                          if(form = 4, strftime(date_trunc('week', purchase_date), '%Y-%m-%d'), purchase_month),
                          if(form = 4, sum(price)::DOUBLE, avg(freight_value))
         FROM subjects JOIN named USING (name) JOIN ({SOLD_UNITS_SQL}) USING (product_id)
         WHERE purchase_date IS NOT NULL GROUP BY 1, 2, form)
SELECT call_id, if(label IS NULL, 'no_data', 'answered') AS status, label, figure
FROM forms LEFT JOIN figures USING (call_id)"""
