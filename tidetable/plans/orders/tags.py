"""Order reports by tag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode

from tidetable.functions.tags import distinct_tags, listed_tags
from tidetable.plans.orders.columns import order_value
from tidetable.sources.readers import read_table
from tidetable.sources.tables import SALES_ORDERS, Source


def explode_customer_tags(orders: DataFrame) -> DataFrame:
    """Return one (customer, tag) row for each tag on each order."""
    return orders.select(
        "customer_name", explode(listed_tags(col("tags"))).alias("tag")
    )


def customer_tags(spark: SparkSession, source: Source) -> DataFrame:
    """Explode each order's colon-separated tags into (customer, tag) rows."""
    return explode_customer_tags(read_table(spark, source, SALES_ORDERS))


def tag_order_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the order count, distinct customer count and total value for each tag."""
    tagged_orders = read_table(spark, source, SALES_ORDERS).withColumn(
        "tag", explode(distinct_tags(col("tags")))
    )
    return tagged_orders.groupBy("tag").agg(
        count("*").alias("order_count"),
        count_distinct("customer_name").alias("customer_count"),
        F.sum(order_value()).alias("total_value"),
    )
