"""Revenue, order and delivery metrics and rates by period and by dimension (status, category, seller and so on)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, concat_ws, desc, expr, lit, when

from marketloop.operators.delivery import days_after_purchase, is_delivered, is_on_time
from marketloop.operators.joins import lookup_join
from marketloop.operators.ordering import with_group_row_number
from marketloop.operators.sales import with_purchase_calendar, with_category
from marketloop.sources.scratch import materialize

METRIC_KEYS = ["dimension", "member", "period"]
ADDITIVE_COLUMNS = ("revenue", "order_count", "deliveries", "on_time", "timed", "days")
COUNT_EXPRS = {
    "order_count": "count(*)",
    "canceled_count": "count_if(canceled)",
    "deliveries": "count(late)",
    "late_count": "count_if(late)",
}
PERIODS_EXPR = "explode(array_compact(array('all', left(month, 4), month))) AS period"

# Each item expands to a row for its category, seller and product, plus a null-member row for the order total.
ITEM_MEMBERS_EXPR = "stack(4, 'category', category, 'seller_id', seller_id, 'product_id', product_id, NULL, NULL)"
ORDER_MEMBERS_EXPR = "if(dimension IS NULL, map('all', 'all', 'order_status', order_status), map(dimension, member))"


def business_metrics(
    orders: DataFrame, items: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute one row of metrics per ``dimension``, ``member`` and purchase ``period`` (``all``, a year or a month).

    Each row has revenue, order and delivery metrics, the share of the period's revenue, prior-year revenue, and the
    top and bottom revenue ranks, with ties broken by member. An order counts once for each member it has items for.
    Orders without items count only overall and for their status, and orders without a date only in period ``all``.
    """
    monthly = _aggregate_monthly(orders, items, categories).selectExpr(
        "*", PERIODS_EXPR
    )
    period_totals = materialize(
        monthly.groupBy(METRIC_KEYS).agg(
            *(F.sum(name).alias(name) for name in ADDITIVE_COLUMNS)
        )
    )

    ranked = period_totals.withColumn("contest", concat_ws(" ", "dimension", "period"))
    for rank_column, sort_order in (
        ("top_rank", desc("revenue")),
        ("bottom_rank", asc("revenue")),
    ):
        ranked = with_group_row_number(
            ranked, "contest", [sort_order, "member"], rank_column, "members"
        ).drop("members")
    overall_revenue = period_totals.filter("dimension = 'all'").selectExpr(
        "period", "double(revenue) AS overall"
    )
    next_year_expr = "lpad(string(try_cast(left(period, 4) AS int) + 1), 4, '0') || substr(period, 5) AS period"
    prior_year_revenue = period_totals.filter("period < '9999'").selectExpr(
        "dimension", "member", next_year_expr, "double(revenue) AS earlier"
    )
    return (
        ranked.join(overall_revenue, "period")
        .join(prior_year_revenue, METRIC_KEYS, "left")
        .selectExpr(
            *METRIC_KEYS,
            "double(revenue) AS total_revenue",
            "order_count",
            "deliveries",
            "try_divide(days, timed) AS avg_delivery_days",
            "try_divide(100 * on_time, deliveries) AS on_time_pct",
            "try_divide(100 * double(revenue), overall) AS revenue_pct",
            "earlier AS revenue_year_before",
            "top_rank",
            "bottom_rank",
        )
    )


def order_rates(
    orders: DataFrame, items: DataFrame, payments: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute cancellation and late-delivery rates per ``dimension``, ``member`` and purchase ``period``.

    An order counts overall and once for each of its sellers, categories and payment types. Members are ranked by
    descending rate, with ties broken by member. The ranks ignore sample size, so the counts are returned as well.
    Members without deliveries have a null late rate and late rank. Orders without a date count only in period ``all``.
    """
    item_members_expr = "stack(2, 'seller_id', seller_id, 'category', category)"
    item_members = with_category(items, categories).selectExpr(
        "order_id", item_members_expr
    )
    payment_members = payments.selectExpr(
        "order_id", "'payment_type' AS dimension", "payment_type AS member"
    )
    outcomes = with_purchase_calendar(orders).select(
        "order_id",
        col("purchase_month").alias("month"),
        expr("order_status = 'canceled' AS canceled"),
        when(is_delivered(), ~is_on_time()).alias("late"),
    )
    overall_outcomes = outcomes.withColumns(
        {"dimension": lit("all"), "member": lit("all")}
    )
    member_outcomes = lookup_join(
        payment_members.union(item_members).distinct(), outcomes, "order_id"
    ).unionByName(overall_outcomes)
    by_month = member_outcomes.groupBy("dimension", "member", "month")
    monthly = by_month.agg(
        *(expr(count_expr).alias(name) for name, count_expr in COUNT_EXPRS.items())
    )
    counts = (
        monthly.selectExpr("*", PERIODS_EXPR)
        .groupBy(METRIC_KEYS)
        .agg(*(F.sum(name).alias(name) for name in COUNT_EXPRS))
    )

    ranked = materialize(
        counts.selectExpr(
            "*",
            "100 * canceled_count / order_count AS canceled_pct",
            "try_divide(100 * late_count, deliveries) AS late_pct",
            "dimension || ' ' || period AS contest",
        )
    )
    for rank_column, rate_column in (
        ("canceled_rank", "canceled_pct"),
        ("late_rank", "late_pct"),
    ):
        ranked = with_group_row_number(
            ranked, "contest", [desc(rate_column), "member"], rank_column, "members"
        ).drop("members")
    return ranked.withColumn(
        "late_rank", expr("if(deliveries > 0, late_rank, NULL)")
    ).drop("contest")


def _aggregate_monthly(
    orders: DataFrame, items: DataFrame, categories: DataFrame
) -> DataFrame:
    """Aggregate by dimension, member and month. An order has one month, so distinct order counts sum across months."""
    item_members = with_category(items, categories).selectExpr(
        "order_id", "price", f"{ITEM_MEMBERS_EXPR} AS (dimension, member)"
    )
    order_revenue = item_members.groupBy("order_id", "dimension", "member").agg(
        F.sum("price").alias("revenue")
    )
    outcomes = with_purchase_calendar(orders).select(
        "order_id",
        "order_status",
        col("purchase_month").alias("month"),
        when(is_delivered(), is_on_time()).alias("on_time"),
        when(is_delivered(), days_after_purchase("order_delivered_timestamp")).alias(
            "days"
        ),
    )
    order_totals = outcomes.join(
        order_revenue.filter("dimension IS NULL"), "order_id", "left"
    )
    member_subtotals = lookup_join(
        order_revenue.filter("dimension IS NOT NULL"), outcomes, "order_id"
    )
    members_expr = f"explode({ORDER_MEMBERS_EXPR}) AS (dimension, member)"
    member_facts = order_totals.unionByName(member_subtotals).selectExpr(
        "month", "revenue", "on_time", "days", members_expr
    )
    return member_facts.groupBy("dimension", "member", "month").agg(
        expr("nvl(sum(revenue), 0) AS revenue"),
        expr("count(*) AS order_count"),
        expr("count(on_time) AS deliveries"),
        expr("count_if(on_time) AS on_time"),
        expr("count(days) AS timed"),
        expr("sum(days) AS days"),
    )
