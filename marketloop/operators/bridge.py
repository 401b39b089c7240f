"""Year-over-year revenue bridge: new and lost products, plus volume, mix and price effects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, array, count, date_format, explode, expr

from marketloop.functions.dates import month_label
from marketloop.operators.joins import lookup_join
from marketloop.operators.sales import with_purchase_calendar, with_category
from marketloop.sources.scratch import materialize

PERIOD_VALUE_COLUMNS = ("units", "cents", "old_units", "old_cents")

# Emit each month's sales twice: as current values for that month, and as prior-year values for 12 months later.
STACK_PERIODS_SQL = f"""stack(2, month, units, cents, NULL, NULL, add_months(month, 12), NULL, NULL, units, cents)
    AS (month, {", ".join(PERIOD_VALUE_COLUMNS)})"""

# SQL for each metric in cents, based on per-category sums. The "steady" columns cover products sold in both periods.
BRIDGE_METRICS = {
    "earlier_revenue": "lost + steady_before",
    "new_products": "new",
    "lost_products": "-lost",
    "volume_effect": "at_old_mix - steady_before",
    "mix_effect": "at_old_prices - at_old_mix",
    "price_effect": "steady - at_old_prices",
    "total_revenue": "new + steady",
}


def revenue_bridge(
    orders: DataFrame, items: DataFrame, categories: DataFrame
) -> DataFrame:
    """Decompose the change from ``earlier_revenue`` to ``total_revenue`` per ``period`` and ``category``.

    A period is a month or a year. ``new_products`` covers products sold only in the current period, and
    ``lost_products`` those sold only a year earlier. For the rest, ``volume_effect`` is the change in units at the
    prior-year average price, ``mix_effect`` is the shift between cheaper and more expensive products at prior-year
    prices, and ``price_effect`` is the change in those prices. The five components reconcile to the cent.

    A month is included only if both it and the same month a year earlier have sales, so yearly comparisons cover the
    same months in both years. Undated orders are excluded. Sales are aggregated by product and month before comparing.
    """
    order_months = (
        with_purchase_calendar(orders)
        .selectExpr("order_id", "trunc(purchase_date, 'month') AS month")
        .dropna()
    )
    by_month = lookup_join(items, order_months, "order_id").groupBy(
        "product_id", "month"
    )
    monthly_sales = materialize(
        by_month.agg(
            count("*").alias("units"), expr("bigint(100 * sum(price)) AS cents")
        )
    )
    comparable_months = materialize(
        monthly_sales.select("month")
        .distinct()
        .intersect(monthly_sales.select(add_months("month", 12)).distinct())
    )

    stacked_sales = monthly_sales.selectExpr("product_id", STACK_PERIODS_SQL).join(
        comparable_months, "month"
    )
    periods = explode(array(month_label("month"), date_format("month", "yyyy")))
    by_product = stacked_sales.withColumn("period", periods).groupBy(
        "product_id", "period"
    )
    product_totals = with_category(
        by_product.agg(*(F.sum(name).alias(name) for name in PERIOD_VALUE_COLUMNS)),
        categories,
    )
    category_totals = product_totals.groupBy("period", "category").agg(
        expr("sum(cents) FILTER (WHERE old_units IS NULL) AS new"),
        expr("sum(old_cents) FILTER (WHERE units IS NULL) AS lost"),
        expr("sum(cents) FILTER (WHERE old_units > 0) AS steady"),
        expr("sum(old_cents) FILTER (WHERE units > 0) AS steady_before"),
        expr("sum(units) FILTER (WHERE old_units > 0) AS steady_units"),
        expr("sum(old_units) FILTER (WHERE units > 0) AS steady_units_before"),
        expr(
            "sum(units::decimal(18) * old_cents::decimal(19) div old_units) AS at_old_prices"
        ),
    )
    at_old_mix_sql = "steady_units::decimal(18) * steady_before::decimal(19) div steady_units_before AS at_old_mix"
    metric_exprs = (
        f"({cents_sql}) / 100 AS {name}" for name, cents_sql in BRIDGE_METRICS.items()
    )
    return (
        category_totals.selectExpr("*", at_old_mix_sql)
        .fillna(0)
        .selectExpr("period", "category", *metric_exprs)
    )
