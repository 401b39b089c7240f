"""Registry for looking up built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc

from marketloop.queries import (
    agents,
    answers,
    corpus,
    delivery,
    loading,
    opportunities,
    payments,
    predictions,
    sales,
    search,
    signals,
    warehouse,
)

QUERY_MODULES = (
    loading,
    sales,
    delivery,
    payments,
    warehouse,
    corpus,
    search,
    answers,
    agents,
    opportunities,
    signals,
    predictions,
)

# Display sort keys for queries whose results have a natural order. A leading minus means descending.
DISPLAY_ORDER = {
    "sales_summary": "purchase_date order_status",
    "monthly_sales": "month category order_status",
    "monthly_sales_by_region": "month category region",
    "revenue_bridge": "-period -total_revenue category",
    "product_revenue": "-total_revenue product_id",
    "top_products": "revenue_rank",
    "category_top_products": "category category_rank",
    "top_sellers": "-total_revenue seller_id",
    "seller_scorecard": "-total_revenue seller_id",
    "business_metrics": "dimension -period top_rank",
    "order_rates": "dimension -period canceled_rank",
    "delivery_performance": "month",
    "delivery_trend": "month",
    "delivery_percentiles": "month",
    "payment_analysis": "-total_value payment_type",
    "payment_distribution": "payment_type payment_installments",
    "payment_trend": "month payment_type",
    "agent_interaction_stats": "-total_queries agent_name",
    "category_facets": "facet_rank",
    "search_topk": "call_id hit_rank",
    "product_subjects": "product_id subject_rank",
    "linked_search": "call_id hit_rank",
    "learnt_rerank": "call_id hit_rank",
    "ranking_comparison": "step",
    "search_quality": "ndcg -call_count question",
    "signal_counts": "type_ord",
    "competitor_mentions": "-total_signals keyword",
}


def sort_for_display(query_name: str, df: DataFrame) -> DataFrame:
    """Sort a query result for display. Queries do not sort their own output because stored tables are unordered."""
    keys = [
        desc(key[1:]) if key.startswith("-") else asc(key)
        for key in DISPLAY_ORDER.get(query_name, "").split()
    ]
    return df.orderBy(keys) if keys else df


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the functions defined in the query modules whose first parameters are ``(spark, data_dir)``, by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
