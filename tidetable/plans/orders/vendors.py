"""Order reports by vendor.

Where possible, orders are pre-aggregated by product before the join to the vendor table. This
avoids join key skew from best-selling products, and Spark picks the join strategy by size.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, trunc

from tidetable.operators.joins import join_lookup
from tidetable.operators.ranking import top_per_group
from tidetable.plans.orders.columns import (
    PRODUCT_DISCOUNTS,
    discount,
    order_day,
    order_value,
)
from tidetable.plans.orders.customers import filter_complete_orders
from tidetable.sinks.exports import publish_result
from tidetable.sources.readers import read_table, register_table
from tidetable.sources.tables import PRODUCT_VENDOR, SALES_ORDERS, Source


def sum_quantity_by_product_vendor(orders: DataFrame, vendors: DataFrame) -> DataFrame:
    """Sum order quantity by product and vendor, with inner join semantics.

    If a pair appears twice in ``vendors``, its orders are therefore counted twice.
    """
    product_quantities = orders.groupBy("product").agg(
        F.sum("quantity").alias("quantity")
    )
    listing_counts = vendors.groupBy("product", "vendor").agg(
        F.count("*").alias("listings")
    )
    total = (col("quantity") * col("listings")).alias("total_quantity")
    return product_quantities.join(listing_counts, "product").select(
        "product", "vendor", total
    )


def get_distinct_product_vendors(vendors: DataFrame) -> DataFrame:
    """Drop rows with nulls from the manually maintained vendor table and deduplicate it."""
    return vendors.dropna().distinct()


def product_vendor_quantities(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Register the order and vendor tables, and sum quantity by product and vendor."""
    quantities = sum_quantity_by_product_vendor(
        register_table(spark, source, SALES_ORDERS),
        register_table(spark, source, PRODUCT_VENDOR),
    )
    return publish_result(quantities, output)


def vendor_item_counts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return the total quantity ordered from each vendor."""
    quantities = sum_quantity_by_product_vendor(
        read_table(spark, source, SALES_ORDERS),
        read_table(spark, source, PRODUCT_VENDOR),
    )
    item_counts = quantities.groupBy("vendor").agg(
        F.sum("total_quantity").alias("item_count")
    )
    return publish_result(item_counts, output)


def vendor_product_counts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Count each vendor's rows in the ``product_vendor`` table."""
    vendors = read_table(spark, source, PRODUCT_VENDOR)
    return publish_result(
        vendors.groupBy("vendor").agg(F.count("*").alias("product_count")), output
    )


def vendor_monthly_net_value(
    spark: SparkSession,
    source: Source,
    *,
    discounts: Mapping[str, float] = PRODUCT_DISCOUNTS,
) -> DataFrame:
    """Return each vendor's monthly order count, gross value and net value after discounts.

    Each order with a valid date and value is attributed in full to every vendor of its product.
    """
    monthly_totals = (
        read_table(spark, source, SALES_ORDERS)
        .groupBy("product", trunc(order_day(), "month").alias("order_month"))
        .agg(
            F.count(order_value()).alias("orders"), F.sum(order_value()).alias("gross")
        )
        .dropna()
    )
    return (
        monthly_totals.join(
            get_distinct_product_vendors(read_table(spark, source, PRODUCT_VENDOR)),
            "product",
        )
        .groupBy("vendor", "order_month")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("gross").alias("gross_value"),
            F.sum(col("gross") * (1 - discount(discounts))).alias("net_value"),
        )
    )


def vendor_top_customers(
    spark: SparkSession, source: Source, *, count: int = 3
) -> DataFrame:
    """Return each vendor's top customers by quantity ordered, breaking ties by name."""
    orders = filter_complete_orders(read_table(spark, source, SALES_ORDERS))
    item_counts = (
        join_lookup(
            orders,
            get_distinct_product_vendors(read_table(spark, source, PRODUCT_VENDOR)),
            ["product"],
        )
        .groupBy("vendor", "customer_name")
        .agg(F.sum("quantity").alias("item_count"))
    )
    sort_order = [desc("item_count"), asc("customer_name")]
    top_customers = top_per_group(
        item_counts, ["vendor"], sort_order, count, rank="customer_rank"
    )
    return top_customers.select(
        "vendor", "customer_rank", "customer_name", "item_count"
    )
