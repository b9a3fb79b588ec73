"""Per-customer order summaries and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, desc_nulls_last, struct
from pyspark.sql.types import StructType

from tidetable.operators.ranking import top_n_rows
from tidetable.plans.orders.columns import order_day, order_value, finite_rate
from tidetable.plans.orders.pricing import register_enhanced_sales_view
from tidetable.session import new_temp_path
from tidetable.sinks.exports import publish_result, write_tables
from tidetable.sources.readers import read_table, register_table
from tidetable.sources.tables import SALES_ORDERS, Source

PREVIEW_ROW_LIMIT = 5
CUSTOMER_SUMMARY_SCHEMA = "customer_name string, total_quantity bigint, avg_rate double"


def summarize_by_customer_product(orders: DataFrame) -> DataFrame:
    """Compute total quantity and unweighted mean, min and max rate per customer and product."""
    return orders.groupBy("customer_name", "product").agg(
        F.sum("quantity").alias("total_quantity"),
        avg(finite_rate()).alias("avg_rate"),
        F.min(finite_rate()).alias("min_rate"),
        F.max(finite_rate()).alias("max_rate"),
    )


def first_orders(orders: DataFrame) -> DataFrame:
    """Return the first orders by customer, product and descending quantity, nulls last."""
    sort_order = [
        asc_nulls_last("customer_name"),
        asc_nulls_last("product"),
        desc_nulls_last("quantity"),
    ]
    return top_n_rows(
        orders.select("customer_name", "product", "quantity"),
        sort_order,
        PREVIEW_ROW_LIMIT,
    )


def first_summaries(summary: DataFrame) -> DataFrame:
    """Return the first summaries by customer, descending total quantity and product, nulls last."""
    sort_order = [
        asc_nulls_last("customer_name"),
        desc_nulls_last("total_quantity"),
        asc_nulls_last("product"),
    ]
    return top_n_rows(summary, sort_order, PREVIEW_ROW_LIMIT)


def order_preview(spark: SparkSession, source: Source) -> DataFrame:
    """Return five arbitrary orders without a full table scan."""
    orders = read_table(spark, source, SALES_ORDERS)
    return orders.select("customer_name", "product", "quantity", "rate").limit(
        PREVIEW_ROW_LIMIT
    )


def orders_sorted_first_five(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first five orders by customer, product and descending quantity."""
    return first_orders(read_table(spark, source, SALES_ORDERS))


def customer_product_first_five(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first five customer-product summaries by customer and descending quantity."""
    return first_summaries(
        summarize_by_customer_product(read_table(spark, source, SALES_ORDERS))
    )


def customer_product_report(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Summarize quantity and rates by customer and product, with two sorted previews.

    Writes ``customer_products``, ``first_orders`` and ``first_summaries``, registers the
    ``enhanced_sales`` view and returns ``customer_products``.
    """
    output = output or new_temp_path(spark, "customer_product_report")
    orders = read_table(spark, source, SALES_ORDERS)
    register_enhanced_sales_view(orders)
    tables = {
        "customer_products": summarize_by_customer_product(orders),
        "first_orders": first_orders(orders),
    }
    summary = write_tables(output, tables)["customer_products"]
    write_tables(output, {"first_summaries": first_summaries(summary)})
    return summary


def customer_quantity_and_rate(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compute total quantity and unweighted mean rate per customer, cast to the summary schema."""
    summary = (
        register_table(spark, source, SALES_ORDERS)
        .groupBy("customer_name")
        .agg(
            F.sum("quantity").alias("total_quantity"),
            avg(finite_rate()).alias("avg_rate"),
        )
    )
    return publish_result(
        summary.to(StructType.fromDDL(CUSTOMER_SUMMARY_SCHEMA)), output
    )


def filter_complete_orders(orders: DataFrame) -> DataFrame:
    """Select customer, product and quantity, dropping rows where any of them is null."""
    return orders.select("customer_name", "product", "quantity").dropna()


def customer_favourite_product(spark: SparkSession, source: Source) -> DataFrame:
    """Find each customer's top product by total quantity, breaking ties by product name."""
    quantities = (
        filter_complete_orders(read_table(spark, source, SALES_ORDERS))
        .groupBy("customer_name", "product")
        .agg(F.sum("quantity").alias("quantity"))
    )
    return quantities.groupBy("customer_name").agg(
        F.min(struct(-col("quantity"), "product"))["product"].alias("product"),
        F.max("quantity").alias("product_quantity"),
        F.sum("quantity").alias("customer_quantity"),
    )


def customer_running_value(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each customer's daily order value and its running total.

    Orders are pre-aggregated by day, so each window partition has at most one row per calendar
    day regardless of the customer's order volume.
    """
    daily_totals = (
        read_table(spark, source, SALES_ORDERS)
        .groupBy("customer_name", order_day().alias("order_day"))
        .agg(F.sum(order_value()).alias("day_value"))
        .dropna(subset=["order_day", "day_value"])
    )
    customer_window = Window.partitionBy("customer_name").orderBy("order_day")
    running_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_totals.withColumn(
        "running_value", F.sum("day_value").over(running_window)
    )
