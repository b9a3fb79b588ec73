"""Models that predict users' next actions from their browsing history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tidetable.functions.times import HOUR_MS, utc_day
from tidetable.operators.chains import compute_hitting_probabilities
from tidetable.operators.joins import broadcast_if_small, join_lookup
from tidetable.operators.ranking import first_per_group
from tidetable.plans.browser.history import action_transitions
from tidetable.plans.browser.steps import LOGOUT, read_steps
from tidetable.session import materialize
from tidetable.sources.tables import Source

FIRST_TEST_DAY = dt.date(2021, 3, 3)


def logout_chance_by_action(
    spark: SparkSession, source: Source, *, max_steps: int = 10
) -> DataFrame:
    """Compute, per action, the probability of a logout within 1 to ``max_steps`` steps.

    Observed transitions are modelled as a Markov chain; ``round_no`` is the number of steps.
    """
    transitions = action_transitions(spark, source).select(
        "from_action", "to_action", "step_share"
    )
    probabilities = compute_hitting_probabilities(
        transitions.toDF("state", "next_state", "share"), LOGOUT, max_steps
    )
    return probabilities.toDF("action_name", "round_no", "logout_chance")


def next_action_prediction(
    spark: SparkSession, source: Source, *, first_test_day: dt.date = FIRST_TEST_DAY
) -> DataFrame:
    """Train on steps before ``first_test_day`` (UTC) and predict the action of all other steps.

    Each row contains the ``actual_action`` and the ``predicted_action``. The prediction is null
    only if the training set is empty.
    """
    context_keys = ["user_name", "previous_action"]
    steps = materialize(
        read_steps(spark, source).select(
            *context_keys, "event_ms", "event_id", "action_name"
        )
    )
    is_test = utc_day(col("event_ms")) >= first_test_day
    predictions = predict_actions(
        steps.where(~is_test), steps.where(is_test).select(context_keys)
    )
    return (
        join_lookup(steps.where(is_test), materialize(predictions), context_keys)
        .withColumnRenamed("action_name", "actual_action")
        .select(
            "user_name",
            "event_ms",
            "event_id",
            "actual_action",
            "previous_action",
            "predicted_action",
        )
    )


def predict_actions(train_df: DataFrame, contexts: DataFrame) -> DataFrame:
    """Return a ``predicted_action`` for each distinct ``user_name`` and ``previous_action``.

    The model compares two candidates: the most frequent successor of the previous action and the
    user's most frequent action. Each is scored as its transition count times the user's smoothed
    lift for that action. If neither is known, it falls back to the most frequent action overall.
    """
    transition_counts = materialize(
        train_df.groupBy("previous_action", "action_name").count()
    )
    even_count = count_if(col("event_ms") % (2 * HOUR_MS) < HOUR_MS).alias(
        "in_even_hours"
    )
    user_action_counts = materialize(
        train_df.groupBy("user_name", "action_name").agg(
            count("*").alias("count"), even_count
        )
    )
    action_counts = transition_counts.groupBy("action_name").agg(
        F.sum("count").alias("overall")
    )
    total_steps, most_frequent_action, baseline_match_rate = action_counts.agg(
        F.sum("overall"),
        F.min(struct(-col("overall"), "action_name"))["action_name"],
        F.sum(F.pow("overall", 2)) / F.pow(F.sum("overall"), 2),
    ).first()
    user_lifts = join_lookup(user_action_counts, action_counts, ["action_name"]).select(
        "user_name", "action_name", col("count") / col("overall") * lit(total_steps)
    )

    top_successors = broadcast_if_small(
        _get_most_frequent_action(transition_counts, "previous_action", "usual")
    )
    transition_counts = broadcast_if_small(transition_counts)
    candidates = (
        contexts.distinct()
        .join(top_successors, "previous_action", "left")
        .join(
            _get_most_frequent_action(user_action_counts, "user_name", "favourite"),
            "user_name",
            "left",
        )
    )
    weight = _estimate_preference_weight(user_action_counts, baseline_match_rate)
    score = zeroifnull("followed") * (1 - weight + weight * zeroifnull("liking"))
    for candidate in ("usual", "favourite"):
        transition_keys = ["previous_action", candidate]
        lift_keys = ["user_name", candidate]
        candidates = (
            candidates.join(
                transition_counts.toDF(*transition_keys, "followed"),
                transition_keys,
                "left",
            )
            .join(user_lifts.toDF(*lift_keys, "liking"), lift_keys, "left")
            .withColumn(f"{candidate}_score", score)
            .drop("followed", "liking")
        )
    user_override = when(col("favourite_score") > col("usual_score"), col("favourite"))
    prediction = coalesce(user_override, "usual", lit(most_frequent_action))
    return candidates.select(*contexts.columns, prediction.alias("predicted_action"))


def _get_most_frequent_action(
    counts: DataFrame, key: str, output_col: str
) -> DataFrame:
    top_actions = first_per_group(counts, [key], [desc("count"), "action_name"])
    return top_actions.select(key, col("action_name").alias(output_col))


def _estimate_preference_weight(
    user_action_counts: DataFrame, baseline_match_rate: float
) -> float:
    """Estimate the weight, from 0 to 1, to give to per-user action preferences.

    The weight is the chance-corrected agreement between a user's actions in even and odd hours.
    Comparing across hours avoids mistaking repeated actions within one visit for a preference.
    """
    even = col("in_even_hours").cast("double")
    odd = col("count") - col("in_even_hours")
    match_rate = try_divide(F.sum(even * odd), F.sum(even) * F.sum(odd)).alias("same")
    (observed,) = (
        user_action_counts.groupBy("user_name").agg(match_rate).agg(avg("same")).first()
    )
    if observed is None or observed <= baseline_match_rate:
        return 0.0
    return (observed - baseline_match_rate) / (1 - baseline_match_rate)
