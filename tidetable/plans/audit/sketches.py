"""Approximate audit stream aggregations whose state does not grow with the number of users."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    unix_millis,
    xxhash64,
)

from tidetable.functions.times import DAY_MS, HOUR_MS, window_start
from tidetable.operators.frequent import (
    SUMMARY_SCHEMA,
    update_summary,
    get_frequent_items,
)
from tidetable.plans.audit.columns import has_user
from tidetable.sources.tables import AUDIT_TRAIL, Source
from tidetable.streaming.job import StreamJob
from tidetable.streaming.options import StreamOptions

# A HyperLogLog sketch of 2^14 buckets has a standard error of about 0.8%.
SKETCH_BITS = 14


def approx_active_users(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Estimate distinct users per UTC hour and day of arrival, without storing user names.

    The ``hours`` table holds one HyperLogLog sketch per hour. Daily estimates use the union of the
    hourly sketches, so a user who is active in several hours is counted once.
    """
    job = StreamJob("approx_active_users", spark, source, output, options)
    # Hash the names first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("user_name"), SKETCH_BITS)
    hourly_sketches = (
        job.read(AUDIT_TRAIL)
        .where(has_user())
        .groupBy(window_start(unix_millis("arrived_at"), HOUR_MS).alias("hour_start"))
        .agg(count("*").alias("record_count"), sketch.alias("users"))
    )
    hourly_table = job.upsert("hours", hourly_sketches, ["hour_start"])
    job.run()

    periods = (
        struct(
            lit(granularity).alias("period_kind"),
            window_start(unix_millis("hour_start"), width_ms).alias("period_start"),
        )
        for granularity, width_ms in {"hour": HOUR_MS, "day": DAY_MS}.items()
    )
    return (
        hourly_table.read()
        .select(inline(array(*periods)), "record_count", "users")
        .groupBy("period_kind", "period_start")
        .agg(
            F.sum("record_count").alias("record_count"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        )
    )


def approx_heavy_users(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    options: StreamOptions | None = None,
    *,
    share: float = 0.005,
    error: float = 0.001,
) -> DataFrame:
    """Find heavy hitters: users who account for more than ``share`` of all audit records.

    The job keeps ``1 / error`` counters. There are no false negatives, and counts are
    overestimated by at most ``error`` times the number of records, regardless of arrival order.
    """
    if not 0 < error <= share:
        raise ValueError("error must be positive and at most share")
    job = StreamJob("approx_heavy_users", spark, source, output, options, error=error)
    summary_table = job.snapshot_table("state/summary", SUMMARY_SCHEMA)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_summary = update_summary(
            summary_table.read(before=batch_id), batch_df, math.ceil(1 / error)
        )
        summary_table.replace(updated_summary, batch_id)

    users = (
        job.read(AUDIT_TRAIL).where(has_user()).select(col("user_name").alias("item"))
    )
    job.each_batch("summary", users, merge_batch, cache=False)
    job.run()
    heavy_hitters = get_frequent_items(summary_table.read(), share)
    return heavy_hitters.toDF("user_name", "approx_records", "total_records")
