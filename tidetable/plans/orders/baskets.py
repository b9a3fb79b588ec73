"""Market basket analysis of products bought by the same customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tidetable.operators.joins import join_salted
from tidetable.operators.ranking import top_per_group
from tidetable.session import materialize
from tidetable.sources.readers import read_table
from tidetable.sources.tables import SALES_ORDERS, Source


def products_bought_together(
    spark: SparkSession, source: Source, *, count: int = 5
) -> DataFrame:
    """Return each product's top ``count`` co-purchased products, ranked by shared buyers.

    A buyer is a customer who ordered a positive quantity; ties are broken by product name. Product
    pairs are aggregated map-side, so per-customer pairs are never shuffled. The self-join is
    salted to spread customers with very many products across tasks.
    """
    orders = read_table(spark, source, SALES_ORDERS).where("quantity > 0")
    purchases = materialize(
        orders.select("customer_name", "product").dropna().distinct()
    )
    pair_counts = (
        join_salted(
            purchases.toDF("buyer", "a"), purchases.toDF("buyer", "b"), ["buyer"]
        )
        .where("a < b")
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared_buyers"))
        .selectExpr(
            "stack(2, a, b, b, a) AS (product, partner_product)", "shared_buyers"
        )
    )
    sort_order = [desc("shared_buyers"), "partner_product"]
    top_pairs = top_per_group(
        pair_counts, ["product"], sort_order, count, rank="partner_rank"
    )
    buyer_share = (col("shared_buyers") / col("count")).alias("buyer_share")
    return top_pairs.join(purchases.groupBy("product").count(), "product").select(
        "product", "partner_rank", "partner_product", "shared_buyers", buyer_share
    )
