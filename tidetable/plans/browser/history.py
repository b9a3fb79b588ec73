"""Batch reports on the stored browsing history."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from tidetable.functions.times import HOUR_MS, window_start
from tidetable.operators.joins import join_lookup
from tidetable.operators.ordered import KeyedOrder
from tidetable.operators.ranking import is_lower_median, value_distribution
from tidetable.plans.browser.steps import (
    LOGIN,
    LOGOUT,
    continues_visit,
    read_history,
    read_steps,
)
from tidetable.session import materialize
from tidetable.sources.tables import Source

QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

FUNNEL_STAGES = (LOGIN, "ViewVideo", "ViewLink", "ViewReview", LOGOUT)
_FUNNEL_COLUMNS = ("stage_no", "action_name", "visit_count", "user_count")


def browser_visits(spark: SparkSession, source: Source) -> DataFrame:
    """Sessionize each user's history into numbered visits with start, end and event count.

    A visit starts at the user's first event, at every login and after every logout, so a login
    can only be its first event and a logout only its last.
    """
    history, ordering = read_history(spark, source)
    return ordering.runs(
        history,
        continues_visit(),
        "visit_no",
        start_ms=(F.min, col("event_ms")),
        end_ms=(F.max, col("event_ms")),
        event_count=(F.sum, lit(1)),
        has_login=(F.max, col("action_name") == LOGIN),
        has_logout=(F.max, col("action_name") == LOGOUT),
    )


def concurrent_visits(
    spark: SparkSession,
    source: Source,
    *,
    width_ms: int = HOUR_MS,
    idle_ms: int = 6 * HOUR_MS,
) -> DataFrame:
    """Compute visits started and peak concurrent visits per window (hourly by default).

    A visit is open from its first event through its last. An inactivity gap longer than
    ``idle_ms`` also ends it, so that a bad timestamp cannot keep it open for years. The result has
    a row for every window with at least one open visit.
    """
    history, ordering = read_history(spark, source)
    event_ms = col("event_ms")
    is_same_visit = continues_visit() & (event_ms - col("previous_ms") <= idle_ms)
    visits = ordering.runs(
        history,
        is_same_visit,
        "visit_no",
        first=(F.min, event_ms),
        last=(F.max, event_ms),
    )
    # Also emit a zero delta at the start of each window a visit spans, to sample concurrency there.
    deltas_expr = f"""inline(
        array(struct(first AS at_ms, 1 AS change), struct(last + 1 AS at_ms, -1 AS change))
        || transform(sequence(first DIV {width_ms}, last DIV {width_ms}),
                     hour -> struct(hour * {width_ms} AS at_ms, 0 AS change))
    )"""
    deltas = materialize(
        visits.selectExpr(deltas_expr)
        .groupBy("at_ms")
        .agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("begun")
        )
    )
    return (
        KeyedOrder(deltas, [], ["at_ms"])
        .running(deltas, open=(F.sum, col("change")))
        .where("open > 0")
        .groupBy(window_start(col("at_ms"), width_ms).alias("window_start"))
        .agg(
            F.sum("begun").alias("visits_begun"),
            F.max("open").alias("peak_open_visits"),
        )
    )


def browser_funnel(
    spark: SparkSession, source: Source, *, stages: Sequence[str] = FUNNEL_STAGES
) -> DataFrame:
    """Count the visits that reach each stage of a conversion funnel.

    A visit reaches a stage if it contains the actions up to that stage in order, possibly with
    other actions in between. Greedily matching the earliest event for each stage is optimal, so
    each stage needs just one join of its events to where each visit reached the previous stage.
    """
    history, ordering = read_history(spark, source)
    new_visit_flag = when(continues_visit(), 0).otherwise(1)
    visit_keys = ["user_name", "visit_no"]
    sort_key = struct("event_ms", "event_id", "action_name")
    visit_events = ordering.running(history, visit_no=(F.sum, new_visit_flag)).select(
        *visit_keys, sort_key.alias("place")
    )
    funnel_events = materialize(
        visit_events.where(col("place.action_name").isin(*stages))
    )

    stage_counts, reached_df = [], None
    for stage_no, action in enumerate(stages, start=1):
        stage_events = funnel_events.where(col("place.action_name") == action)
        if reached_df is not None:
            stage_events = join_lookup(stage_events, reached_df, visit_keys).where(
                "place > reached_at"
            )
        reached_df = materialize(
            stage_events.groupBy(visit_keys).agg(F.min("place").alias("reached_at"))
        )
        count_exprs = count("*"), count_distinct("user_name")
        stage_counts.append(reached_df.agg(lit(stage_no), lit(action), *count_exprs))
    funnel = reduce(DataFrame.union, stage_counts).toDF(*_FUNNEL_COLUMNS)
    previous_count = lag("visit_count").over(Window.orderBy("stage_no"))
    return funnel.withColumn(
        "conversion_share", try_divide("visit_count", previous_count)
    )


def action_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute transition counts and probabilities between consecutive actions within visits."""
    counts = materialize(
        read_steps(spark, source)
        .groupBy("previous_action", "action_name")
        .count()
        .toDF("from_action", "to_action", "step_count")
    )
    totals = counts.groupBy("from_action").agg(F.sum("step_count").alias("all_steps"))
    share = col("step_count") / col("all_steps")
    return counts.join(totals, "from_action").select(
        *counts.columns, share.alias("step_share")
    )


def action_duration_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Compute duration statistics for each action, including the exact median."""
    distribution = value_distribution(
        _read_action_durations(spark, source), ["action_name"], "duration_ms"
    )
    return distribution.groupBy("action_name").agg(
        F.max("group_rows").alias("step_count"),
        F.max("group_mean").alias("avg_ms"),
        F.min("duration_ms").alias("min_ms"),
        F.max(when(is_lower_median(), col("duration_ms"))).alias("median_ms"),
        F.max("duration_ms").alias("max_ms"),
    )


def approx_action_duration_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and tail durations of each action with a mergeable sketch."""
    quantiles = percentile_approx(
        "duration_ms", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_columns = (quantiles[i].alias(name) for i, name in enumerate(QUANTILES))
    by_action = _read_action_durations(spark, source).groupBy("action_name")
    return by_action.agg(count("*").alias("step_count"), *quantile_columns)


def _read_action_durations(spark: SparkSession, source: Source) -> DataFrame:
    steps = read_steps(spark, source)
    return steps.select(col("previous_action").alias("action_name"), "duration_ms")
