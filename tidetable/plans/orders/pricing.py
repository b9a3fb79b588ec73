"""Per-order pricing and overall order totals."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from tidetable.plans.orders.columns import (
    PERIOD_START_DATE,
    PERIOD_END_DATE,
    PRODUCT_DISCOUNTS,
    discount,
    is_order_date_between,
    order_value,
)
from tidetable.sinks.exports import publish_result
from tidetable.sources.readers import read_table
from tidetable.sources.tables import SALES_ORDERS, Source

ENHANCED_SALES_VIEW = "enhanced_sales"


def compute_overall_totals(orders: DataFrame) -> DataFrame:
    """Aggregate all orders into one row. Orders with a null quantity count toward the average."""
    return orders.agg(
        count("*").alias("order_count"),
        F.sum("quantity").alias("total_quantity"),
        F.sum(order_value()).alias("total_value"),
        try_divide(F.sum("quantity"), count("*")).alias("avg_quantity"),
    )


def register_enhanced_sales_view(orders: DataFrame) -> None:
    """Add ``total_price`` to the orders and register them as the ``enhanced_sales`` temp view."""
    orders.withColumn("total_price", order_value()).createOrReplaceTempView(
        ENHANCED_SALES_VIEW
    )


def order_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the order count, total quantity, total value and average quantity per order."""
    return compute_overall_totals(read_table(spark, source, SALES_ORDERS))


def enhanced_sales_view(spark: SparkSession, source: Source) -> DataFrame:
    """Register and return the ``enhanced_sales`` view of orders with their total price."""
    register_enhanced_sales_view(read_table(spark, source, SALES_ORDERS))
    return spark.table(ENHANCED_SALES_VIEW)


def orders_in_date_range(
    spark: SparkSession,
    source: Source,
    *,
    first_day: dt.date = PERIOD_START_DATE,
    last_day: dt.date = PERIOD_END_DATE,
) -> DataFrame:
    """Return orders in a date range with their value, excluding those without a valid date."""
    orders = read_table(spark, source, SALES_ORDERS).where(
        is_order_date_between(first_day, last_day)
    )
    return orders.withColumn("order_value", order_value())


def order_net_values(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    discounts: Mapping[str, float] = PRODUCT_DISCOUNTS,
    strict: bool = False,
) -> DataFrame:
    """Return each order's product discount and net value.

    A product missing from ``discounts`` gets no discount, or fails the job if ``strict`` is set.
    """
    orders = read_table(spark, source, SALES_ORDERS)
    net_value = order_value() * (1 - col("discount"))
    priced_orders = orders.withColumn("discount", discount(discounts, strict)).select(
        "order_id", "product", "discount", net_value.alias("net_value")
    )
    return publish_result(priced_orders, output)
