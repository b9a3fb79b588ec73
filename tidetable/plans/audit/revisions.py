"""Event-time aggregations with unbounded lateness: late records update the stored results."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    col,
    explode,
    isnull,
    lit,
    sequence,
    when,
)

from tidetable.functions.times import SECOND_MS, utc_day
from tidetable.operators.sessions import SessionSpec
from tidetable.plans.audit.columns import event_day, has_event_time, has_user
from tidetable.session import cached
from tidetable.sources.tables import AUDIT_TRAIL, Source
from tidetable.streaming.job import StreamJob
from tidetable.streaming.options import StreamOptions
from tidetable.streaming.state import add_totals

_DAILY_ACTIVITY_SCHEMA = (
    "event_day date, user_name string, entity string, operation_name string, "
    "record_count bigint, total_duration bigint, total_changes bigint"
)
_SESSION_COLUMNS = ["user_name", "first_event_ms", "last_event_ms"]
_SESSION_SCHEMA = (
    "event_day date, user_name string, first_event_ms bigint, last_event_ms bigint, "
    "record_count bigint, total_changes bigint"
)


def audit_daily_rollup(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Maintain audit activity totals per UTC day, user, entity and operation.

    The ``daily_activity`` table is partitioned by day, with a null day for records without a valid
    event time. A streaming aggregation could never evict a day's state, so each batch's sums are
    added to the stored rows instead, touching only the affected partitions.
    """
    job = StreamJob("audit_daily_rollup", spark, source, output, options)
    keys = ["event_day", "user_name", "entity", "operation_name"]
    increments = job.read(AUDIT_TRAIL).select(
        event_day().alias("event_day"),
        *keys[1:],
        lit(1).alias("record_count"),
        col("duration").alias("total_duration"),
        col("change_count").alias("total_changes"),
    )
    activity_table = job.keyed_table(
        "daily_activity", _DAILY_ACTIVITY_SCHEMA, keys, partition_by=["event_day"]
    )
    job.each_batch(
        "daily_activity", increments, partial(add_totals, activity_table), cache=False
    )
    job.run()
    return activity_table.read()


def audit_event_time_sessions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    options: StreamOptions | None = None,
    *,
    gap_ms: int = 5 * SECOND_MS,
) -> DataFrame:
    """Maintain event-time sessions per user; late records extend or merge stored sessions.

    Spark's session windows must either evict old sessions or re-emit all of them, so sessions are
    stored in the ``sessions`` table instead. It is partitioned by day, with sessions that span
    midnight in the null partition. Each batch reads only the days and users that it can affect.
    """
    job = StreamJob(
        "audit_event_time_sessions", spark, source, output, options, gap_ms=gap_ms
    )
    keys = ["event_day", *_SESSION_COLUMNS]
    sessions_table = job.keyed_table(
        "sessions", _SESSION_SCHEMA, keys, ["event_day"], ["user_name"]
    )
    sum_columns = ["record_count", "total_changes", "new_records"]
    session_spec = SessionSpec(
        ["user_name"], "first_event_ms", "last_event_ms", sum_columns, gap_ms
    )

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        with (
            cached(session_spec.condense(batch_df)) as new_df,
            cached(
                sessions_table.lookup(_get_affected_user_days(new_df, gap_ms), batch_id)
            ) as stored_df,
        ):
            merged_df = session_spec.merge(
                new_df.unionByName(stored_df, allowMissingColumns=True)
            )
            joined_df = merged_df.join(
                stored_df.select(_SESSION_COLUMNS), _SESSION_COLUMNS, "full"
            )
            is_replaced = isnull("record_count")
            changes_df = joined_df.where((col("new_records") > 0) | is_replaced)
            sessions_table.upsert(
                _with_event_day(changes_df), batch_id, remove_if=is_replaced
            )

    valid_records = job.read(AUDIT_TRAIL).where(has_user() & has_event_time())
    intervals = valid_records.select(
        "user_name",
        col("event_ms").alias("first_event_ms"),
        col("event_ms").alias("last_event_ms"),
        lit(1).alias("record_count"),
        col("change_count").alias("total_changes"),
        lit(1).alias("new_records"),
    )
    job.each_batch("sessions", intervals, upsert_sessions, cache=False)
    job.run()
    return sessions_table.read().drop("event_day")


def _with_event_day(sessions: DataFrame) -> DataFrame:
    first_day = utc_day(col("first_event_ms"))
    last_day = utc_day(col("last_event_ms"))
    return sessions.withColumn("event_day", when(first_day == last_day, first_day))


def _get_affected_user_days(intervals: DataFrame, gap_ms: int) -> DataFrame:
    """Return the (user, day) pairs that the intervals could affect, including the null day."""
    days = sequence(
        utc_day(col("first_event_ms") - gap_ms), utc_day(col("last_event_ms") + gap_ms)
    )
    days_with_null = array_append(days, lit(None).cast("date"))
    return intervals.select("user_name", explode(days_with_null).alias("event_day"))
