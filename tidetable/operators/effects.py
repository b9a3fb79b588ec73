"""Estimate two-way fixed effects (member levels and group effects) by alternating means.

Effects start at 0. An iteration sets each member's level to the mean of ``value - effect`` over
its rows, and then each group's effect to the mean of ``value - level`` over its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tidetable.operators.joins import plan_lookup_join
from tidetable.session import cached, materialize


def estimate_group_effects(df: DataFrame, iterations: int) -> DataFrame:
    """Return ``group`` and ``effect`` from non-null ``member``, ``group`` and ``value`` columns.

    The input is pre-aggregated to one row per member and group, then partitioned by member and
    cached. Each iteration then shuffles only the partial sums per group.
    """
    aggregates = [count("*").alias("n"), F.sum("value").alias("total")]
    pair_totals = df.groupBy("member", "group").agg(*aggregates)
    n = col("n")
    total = col("total")
    member_window = Window.partitionBy("member")
    level = F.sum(total - n * col("effect")).over(member_window) / F.sum(n).over(
        member_window
    )
    effect = F.sum(total - n * col("level")) / F.sum(n)

    with cached(
        pair_totals.repartition("member").sortWithinPartitions("member")
    ) as pair_totals:
        effects = materialize(
            pair_totals.select("group", lit(0.0).alias("effect")).distinct()
        )
        join_effects = plan_lookup_join(pair_totals, effects, ["group"])
        for _ in range(iterations):
            with_levels = join_effects(effects).withColumn("level", level)
            effects = materialize(
                with_levels.groupBy("group").agg(effect.alias("effect"))
            )
    return effects
