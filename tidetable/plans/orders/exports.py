"""Export jobs for order and product data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tidetable.plans.orders.columns import is_order_date_between, order_day, order_value
from tidetable.session import materialize, run_concurrently, new_temp_path
from tidetable.sinks.exports import (
    truncate_date_partitions,
    export_delimited,
    export_text_lines,
    overwrite_date_partitions,
    list_date_partitions,
    write_version,
)
from tidetable.sources.readers import read_table, register_table
from tidetable.sources.tables import PRODUCT_VENDOR, SALES_ORDERS, Source

LARGE_ORDERS_QUERY = """
    SELECT customer_name, product, quantity, rate
    FROM sales_orders
    WHERE product = :product AND quantity > :above_quantity
"""


def mouse_orders_csv_export(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    product: str = "Mouse",
    above_quantity: int = 3,
) -> DataFrame:
    """Export a product's large orders to a single CSV file, overwriting the previous export.

    Writes ``large_orders.csv`` without a header and returns the rows read back from it.
    """
    output = output or new_temp_path(spark, "mouse_orders_csv_export")
    register_table(spark, source, SALES_ORDERS)
    orders = spark.sql(
        LARGE_ORDERS_QUERY, {"product": product, "above_quantity": above_quantity}
    )
    return export_delimited(orders, output, "large_orders").drop("file_no")


def orders_delimited_export(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    delimiter: str = ",",
    file_count: int = 1,
) -> DataFrame:
    """Export all orders to ``file_count`` delimited files, overwriting the previous export.

    Writes ``orders.csv``, ``orders-2.csv`` and so on, without headers. Strings are quoted and
    nulls are written as empty fields. Returns the rows read back, each with its ``file_no``.
    """
    output = output or new_temp_path(spark, "orders_delimited_export")
    orders = read_table(spark, source, SALES_ORDERS)
    return export_delimited(orders, output, "orders", delimiter, file_count)


def orders_semicolon_export(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export all orders in the standard bulk format: four semicolon-delimited files."""
    return orders_delimited_export(spark, source, output, delimiter=";", file_count=4)


def product_list_text_export(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export product names as plain text and return the lines with their total count.

    Writes to the ``products`` directory, which must not already exist.
    """
    output = output or new_temp_path(spark, "product_list_text_export")
    products = read_table(spark, source, PRODUCT_VENDOR)
    lines = export_text_lines(products, "product", f"{output}/products")
    return lines.select(
        col("value").alias("product_line"),
        lit(lines.count()).cast("bigint").alias("product_count"),
    )


def daily_product_totals(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    first_day: dt.date = dt.date.min,
    last_day: dt.date = dt.date.max,
) -> DataFrame:
    """Build or backfill the table of order totals by day and product.

    Returns the full ``daily_totals`` table, which is partitioned by day. Only partitions from
    ``first_day`` to ``last_day`` are overwritten; those that no longer have any orders are
    truncated. Orders without a valid date are excluded and written to a new version of
    ``quarantine`` on each run.
    """
    output = output or new_temp_path(spark, "daily_product_totals")
    table_path = f"{output}/daily_totals"
    orders = read_table(spark, source, SALES_ORDERS)
    totals = (
        orders.where(is_order_date_between(first_day, last_day))
        .groupBy("order_date", "product")
        .agg(
            count("*").alias("order_count"),
            F.sum("quantity").alias("total_quantity"),
            F.sum(order_value()).alias("total_value"),
        )
        .select(order_day().alias("order_day"), "*")
        .drop("order_date")
    )
    existing_days = list_date_partitions(spark, table_path, "order_day")
    if days_to_rebuild := {
        day for day in existing_days if first_day <= day <= last_day
    }:
        totals = materialize(totals)
        days_with_orders = {
            day for (day,) in totals.select("order_day").distinct().collect()
        }
        truncate_date_partitions(
            totals, table_path, "order_day", days_to_rebuild - days_with_orders
        )
    quarantine_tables = {"undated_orders": orders.where(order_day().isNull())}
    run_concurrently(
        spark,
        lambda: overwrite_date_partitions(
            totals, table_path, "order_day", sort_by="product"
        ),
        lambda: write_version(f"{output}/quarantine", quarantine_tables),
    )
    return spark.read.schema(totals.schema).parquet(table_path).select(totals.columns)
