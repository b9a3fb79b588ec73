"""Find frequent items with the mergeable Misra-Gries summary (Agarwal et al., PODS 2012).

A summary is one row: at most k ``counters``, the ``total`` number of items seen, and
``discounted``, the cumulative decrement from evictions, which never exceeds total / (k + 1).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    inline,
    isnotnull,
    struct,
    transform,
    when,
    zeroifnull,
)

SUMMARY_SCHEMA = (
    "total bigint, discounted bigint, counters array<struct<n: bigint, item: string>>"
)


def update_summary(summary: DataFrame, items: DataFrame, size: int) -> DataFrame:
    """Merge the ``item`` column into the summary, keeping at most ``size`` counters.

    ``summary`` may be empty; items must be non-null. After aggregation, each task emits only
    its top counts.
    """
    total, discounted = summary.select("total", "discounted").first() or (0, 0)
    # Count every item under a null sentinel too, which gives the item total in the same pass.
    increments = items.selectExpr("explode(array(item, NULL)) AS item", "1 AS n")
    top_counts = (
        summary.select(inline("counters"))
        .unionByName(increments)
        .groupBy("item")
        .agg(F.sum("n").alias("n"))
        .orderBy(isnotnull("item"), desc("n"))
        .limit(size + 2)
    )
    decrement = col("cut")
    is_item = isnotnull("item")
    return top_counts.agg(
        zeroifnull(F.max(when(~is_item, col("n")))).alias("seen"),
        collect_list(when(is_item, struct("n", "item"))).alias("counters"),
        expr(
            f"IF(count(item) > {size}, min(n) FILTER (WHERE item IS NOT NULL), 0) AS cut"
        ),
    ).select(
        (col("seen") + total).alias("total"),
        (decrement + discounted).alias("discounted"),
        transform(
            F.filter("counters", lambda counter: counter.n > decrement),
            lambda counter: counter.withField("n", counter.n - decrement),
        ).alias("counters"),
    )


def get_frequent_items(summary: DataFrame, share: float) -> DataFrame:
    """Return items that may exceed ``share`` of the total, as ``item``, ``at_most``, ``total``."""
    counters = summary.select("*", inline("counters"))
    bounds = counters.select(
        "item", (col("n") + col("discounted")).alias("at_most"), "total"
    )
    return bounds.where(col("at_most") > share * col("total"))
