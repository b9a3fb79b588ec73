"""Hitting probabilities for Markov chains."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from tidetable.operators.joins import plan_lookup_join
from tidetable.session import materialize


def compute_hitting_probabilities(
    transitions: DataFrame, target: str, max_steps: int
) -> DataFrame:
    """Return each source state's probability of reaching ``target`` within 1 to ``max_steps``.

    ``transitions`` has one row per ``state`` and ``next_state`` with its probability in ``share``,
    and none out of the target. Output columns: ``state``, ``steps``, ``chance``. Each step is one
    skew-aware join, so the transitions into a high in-degree state do not all go to one task.
    """
    if max_steps < 1:
        raise ValueError("max_steps must be at least 1")
    transitions = materialize(transitions.select("state", "next_state", "share"))
    next_state_prob = when(col("next_state") == target, 1.0).otherwise(
        zeroifnull("chance")
    )

    def advance_step(joined: DataFrame) -> DataFrame:
        prob = F.sum(col("share") * next_state_prob).alias("chance")
        return materialize(joined.groupBy(col("state").alias("next_state")).agg(prob))

    probs_by_step = [advance_step(transitions.withColumn("chance", lit(0.0)))]
    join_probs = plan_lookup_join(transitions, probs_by_step[0], ["next_state"], "left")
    while len(probs_by_step) < max_steps:
        probs_by_step.append(advance_step(join_probs(probs_by_step[-1])))
    results = (
        probs.selectExpr("next_state AS state", f"{steps} AS steps", "chance")
        for steps, probs in enumerate(probs_by_step, 1)
    )
    return reduce(DataFrame.union, results)
