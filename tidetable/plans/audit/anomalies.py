"""Anomaly detection on hourly activity, relative to each user's own baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expm1,
    greatest,
    lit,
    log1p,
    sqrt,
    try_divide,
    unix_millis,
)

from tidetable.functions.times import HOUR_MS, window_start
from tidetable.plans.audit.columns import has_event_time, has_user, is_delete
from tidetable.sources.readers import read_table
from tidetable.sources.tables import AUDIT_HISTORY, AUDIT_TRAIL, Source

# The prior assumes that a user's hourly activity varies by about a factor of two (0.7 on a log
# scale). It carries the same weight as PRIOR_HOURS hours of observed history.
PRIOR_STDDEV = 0.7
PRIOR_HOURS = 4


def unusual_audit_users(
    spark: SparkSession,
    source: Source,
    *,
    threshold: float = 3.5,
    min_history_hours: int = 3,
) -> DataFrame:
    """Flag hours in which a user's record, delete or change count deviates from their baseline.

    Each active hour is compared with the user's other active hours (leave-one-out), so a spike
    cannot inflate its own baseline. A log scale makes variation comparable between high- and
    low-volume users. Returns one row per flagged hour and ``measure``, with the ``observed`` and
    ``typical`` values and a ``score`` in standard deviations, which is negative for a drop.
    """
    records = read_table(spark, source, AUDIT_TRAIL)
    return detect_anomalous_hours(
        records, unix_millis("arrived_at"), threshold, min_history_hours
    )


def audit_history_outbursts(
    spark: SparkSession,
    source: Source,
    *,
    threshold: float = 3.0,
    min_history_hours: int = 10,
) -> DataFrame:
    """Find hours in the audit history where a user's activity spikes above their baseline.

    Hours are based on event time. Records without a valid event time are dropped, and the rest
    are deduplicated. The output schema matches ``unusual_audit_users``.
    """
    records = (
        read_table(spark, source, AUDIT_HISTORY).where(has_event_time()).distinct()
    )
    anomalies = detect_anomalous_hours(
        records, col("event_ms"), threshold, min_history_hours
    )
    return anomalies.where("score > 0")


def detect_anomalous_hours(
    records: DataFrame, time_ms: Column, threshold: float, min_history_hours: int
) -> DataFrame:
    """Score each active hour against the user's other active hours and return the outliers."""
    hourly_metrics = (
        records.where(has_user())
        .groupBy("user_name", window_start(time_ms, HOUR_MS).alias("hour_start"))
        .agg(
            count("*").alias("records"),
            count_if(is_delete()).alias("deletes"),
            F.sum(greatest("change_count", lit(0))).alias("changes"),
        )
        .unpivot(["user_name", "hour_start"], None, "measure", "observed")
    )
    # Each window partition has one row per hour, regardless of the user's record volume.
    user_window = Window.partitionBy("user_name", "measure")
    log_value = log1p("observed")
    history_hours = col("history_hours")
    baselines = hourly_metrics.withColumns(
        {
            "history_hours": count("*").over(user_window) - 1,
            "sum": F.sum(log_value).over(user_window) - log_value,
            "squares": F.sum(log_value**2).over(user_window) - log_value**2,
        }
    ).where(history_hours >= min_history_hours)

    mean = try_divide("sum", history_hours)
    sum_sq_deviations = (
        col("squares") - history_hours * mean**2 + PRIOR_HOURS * PRIOR_STDDEV**2
    )
    variance = sum_sq_deviations / (history_hours - 1 + PRIOR_HOURS)
    score = (log_value - mean) / sqrt(variance + try_divide(variance, history_hours))
    return baselines.select(
        "user_name",
        "hour_start",
        "measure",
        "observed",
        expm1(mean).alias("typical"),
        "history_hours",
        score.alias("score"),
    ).where(F.abs("score") >= threshold)
