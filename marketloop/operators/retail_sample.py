"""Generate deterministic synthetic retail data of any size from a real product list."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    expr,
    format_string,
    get,
    lit,
    pmod,
    substring_index,
    xxhash64,
)

from marketloop.operators.ordering import with_row_number

# Allowed values and ranges for generated transactions.
REGIONS = ("North America", "Europe", "Asia Pacific", "Latin America")
SEGMENTS = ("bronze", "silver", "gold", "platinum")
MAX_QUANTITY = 10
LOWEST_PRICE_FACTOR = 0.90
HIGHEST_PRICE_FACTOR = 1.10

PRICE_STEPS = 1_000_000
ROWS_PER_TASK = 2_000_000


def build_product_dimension(products: DataFrame, order_by: str) -> DataFrame:
    """Assign surrogate keys PRD-001, PRD-002, ... by ``order_by``, keeping ``name``, ``category`` and ``base_price``."""
    surrogate_key = format_string("PRD-%03d", "position").alias("product_id")
    return with_row_number(products, [order_by]).select(
        surrogate_key, "name", "category", "base_price"
    )


def sales_transactions(
    dimension: DataFrame, size: int, days: int, end_date: date, seed: int
) -> DataFrame:
    """Generate ``size`` sales of the :func:`build_product_dimension` products over ``days`` days up to ``end_date``.

    Each pseudorandom value is a hash of the seed, field and transaction number. Unlike ``rand``, this produces
    the same rows on any cluster and after any retry.
    """
    spark = dimension.sparkSession
    product_count = dimension.count()
    if days < 1 or (size > 0 and product_count == 0):
        raise ValueError("A sales sample needs at least one day and one product")

    def random_int(field: str, upper_bound: int) -> Column:
        return pmod(xxhash64(lit(f"{seed}/{field}"), "id"), lit(upper_bound))

    def random_choice(field: str, values: Sequence[str]) -> Column:
        return get(lit(list(values)), random_int(field, len(values)).cast("int")).alias(
            field
        )

    num_partitions = max(spark.sparkContext.defaultParallelism, size // ROWS_PER_TASK)
    transactions = spark.range(1, size + 1, 1, num_partitions).withColumn(
        "product_no", random_int("product", max(product_count, 1)) + 1
    )
    products = dimension.withColumn(
        "product_no", substring_index("product_id", "-", -1).cast("bigint")
    )
    price_jitter = (
        (HIGHEST_PRICE_FACTOR - LOWEST_PRICE_FACTOR)
        * random_int("price", PRICE_STEPS + 1)
        / PRICE_STEPS
    )
    priced = transactions.join(products, "product_no").withColumns(
        {
            "quantity": (random_int("quantity", MAX_QUANTITY) + 1).cast("int"),
            "unit_price": F.round(
                col("base_price") * (LOWEST_PRICE_FACTOR + price_jitter), 2
            ),
        }
    )
    return priced.select(
        format_string("TXN-%05d", "id").alias("transaction_id"),
        date_sub(lit(end_date), random_int("date", days).cast("int")).alias(
            "sale_date"
        ),
        col("name").alias("product"),
        "category",
        "quantity",
        "unit_price",
        expr("round(unit_price * quantity, 2) AS total"),
        random_choice("region", REGIONS),
        random_choice("customer_segment", SEGMENTS),
    )
