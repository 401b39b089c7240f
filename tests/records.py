"""Factories for small input DataFrames with sensible defaults. All test records are synthetic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketloop.sources.datasets import create_local_df
from tests.support import table, utc

NOON = utc("2024-07-01 12:00")
DOCUMENT_SCHEMA = "id string, title string, content string, doc_type string, category string, score double, source_file string"


def raw_orders(spark: SparkSession, *records: dict) -> DataFrame:
    defaults = {
        "customer_id": "c1",
        "order_status": "delivered",
        "order_purchase_timestamp": "2024-01-01 10:00:00",
    }
    return table(spark, "raw_orders", records, order_id="o1", **defaults)


def raw_items(spark: SparkSession, *records: dict) -> DataFrame:
    defaults = {
        "product_id": "p1",
        "seller_id": "s1",
        "price": "10.00",
        "freight_value": "1.00",
    }
    return table(spark, "raw_order_items", records, order_id="o1", **defaults)


def raw_payments(spark: SparkSession, *records: dict) -> DataFrame:
    defaults = {
        "payment_type": "voucher",
        "payment_installments": "1",
        "payment_value": "11.00",
    }
    return table(spark, "raw_payments", records, order_id="o1", **defaults)


def raw_reviews(spark: SparkSession, *records: dict) -> DataFrame:
    defaults = {"order_id": "o1", "review_score": "5", "review_comment_message": "Good"}
    return table(spark, "raw_reviews", records, review_id="r1", **defaults)


def insights(spark: SparkSession, *records: dict) -> DataFrame:
    defaults = {
        "agent_name": "guide",
        "question": "Why?",
        "answer": "Because.",
        "synced": False,
    }
    return table(spark, "agent_insights", records, created_at=NOON, **defaults)


def results(spark: SparkSession, *records: dict) -> DataFrame:
    defaults = {
        "analysis_type": "agent_query",
        "result_summary": "Steady",
        "result_data": "{}",
        "consumed": False,
    }
    return table(spark, "analytical_results", records, created_at=NOON, **defaults)


def calls(spark: SparkSession, *records: dict) -> DataFrame:
    defaults = {
        "kind": "advisor",
        "agent_name": "guide",
        "question": "lamp?",
        "reply": "Yes.",
        "model": "small",
    }
    return table(spark, "agent_calls", records, called_at=NOON, **defaults)


def crm_records(spark: SparkSession, *records: dict) -> DataFrame:
    return table(
        spark, "crm_opportunities", records, opportunityid="x", name="X", statecode=0
    )


def documents(
    spark: SparkSession, texts: dict[str, str], categories: dict[str, str] | None = None
) -> DataFrame:
    data = [
        (doc_id, "", text, "review", (categories or {}).get(doc_id, "review"), 4.0, "f")
        for doc_id, text in texts.items()
    ]
    return create_local_df(spark, data, DOCUMENT_SCHEMA)


def questions(spark: SparkSession, *texts: str) -> DataFrame:
    return calls(spark, *({"question": text} for text in texts)).select(
        "call_id", "called_at", "question"
    )
