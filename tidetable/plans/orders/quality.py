"""Data quality checks for the orders table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tidetable.plans.orders.columns import order_day, order_value
from tidetable.sources.readers import read_table
from tidetable.sources.tables import PRODUCT_VENDOR, SALES_ORDERS, Source


def order_quality_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count, per quality check, the orders that other jobs would drop, double-count or fail on.

    The checks are ``null_id``, ``repeated_id``, ``no_customer``, ``bad_date``, ``no_value``,
    ``no_vendor`` and ``several_vendor_rows``. An order may fail multiple checks.
    """
    orders = read_table(spark, source, SALES_ORDERS)
    failures = _count_failures_by_product(
        orders, read_table(spark, source, PRODUCT_VENDOR)
    ).unionByName(_count_duplicate_ids(orders), allowMissingColumns=True)
    totals = failures.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in failures.columns)
    )
    failures_by_check = totals.unpivot("total_rows", None, "check_name", "failing_rows")
    return failures_by_check.select("check_name", "failing_rows", "total_rows")


def _row_checks() -> dict[str, Column]:
    return {
        "null_id": col("order_id").isNull(),
        "no_customer": coalesce("customer_name", lit("")) == "",
        "bad_date": order_day().isNull(),
        "no_value": order_value().isNull(),
    }


def _count_failures_by_product(orders: DataFrame, vendors: DataFrame) -> DataFrame:
    failure_counts = [
        count_if(condition).alias(name) for name, condition in _row_checks().items()
    ]
    product_counts = orders.groupBy("product").agg(
        count("*").alias("total_rows"), *failure_counts
    )
    listing_counts = vendors.groupBy("product").agg(count("*").alias("listings"))
    return product_counts.join(listing_counts, "product", "left").select(
        "total_rows",
        *_row_checks(),
        when(col("listings").isNull(), col("total_rows")).alias("no_vendor"),
        when(col("listings") > 1, col("total_rows")).alias("several_vendor_rows"),
    )


def _count_duplicate_ids(orders: DataFrame) -> DataFrame:
    id_counts = orders.groupBy("order_id").agg(count("order_id").alias("repeated_id"))
    return id_counts.where(col("repeated_id") > 1).select("repeated_id")
