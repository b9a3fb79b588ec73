"""Tumbling, sliding and session windows over the audit topics, based on arrival time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    current_timestamp,
    lit,
    struct,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    unix_millis,
    when,
)

from tidetable.functions.times import MINUTE_MS, SECOND_MS, utc_text, utc_time_of_day
from tidetable.operators.ordered import AggregateSpec
from tidetable.operators.sessions import SessionSpec
from tidetable.plans.audit.columns import has_user
from tidetable.session import cached, run_concurrently
from tidetable.sources.tables import AUDIT_TRAIL, Source
from tidetable.streaming.feeds import AUDIT_TOPIC
from tidetable.streaming.job import StreamJob
from tidetable.streaming.options import StreamOptions
from tidetable.streaming.windows import (
    ArrivalWindows,
    WindowedStream,
    count,
    aggregate_by_window,
)

ARRIVALS_VIEW = "audit_arrivals"

_CHANGE_TOTALS_SCHEMA = "window_start timestamp, window_end timestamp, user_name string, total_changes bigint"
_COUNT_AND_RANGE_SCHEMA = (
    "record_count bigint, min_event_ms bigint, max_event_ms bigint"
)
_USER_COUNTS_SCHEMA = "window_start timestamp, user_name string, record_count bigint"


def audit_sliding_summary(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    options: StreamOptions | None = None,
    *,
    width_ms: int = 10 * SECOND_MS,
    slide_ms: int = 5 * SECOND_MS,
) -> DataFrame:
    """Compute the count and event time range of audit messages per sliding window.

    The range exposes producer clock skew, so invalid event times are kept. Each window is
    appended to ``windows`` once it closes.
    """
    job = StreamJob(
        "audit_sliding_summary",
        spark,
        source,
        output,
        options,
        width_ms=width_ms,
        slide_ms=slide_ms,
    )
    time_cols = {
        "min_time": utc_time_of_day(col("min_event_ms")),
        "max_time": utc_time_of_day(col("max_event_ms")),
    }
    windows = ArrivalWindows(width_ms, slide_ms)
    summary = WindowedStream(job, AUDIT_TOPIC, windows, [], _count_and_range_aggs())
    return summary.run("windows", lambda df: df.withColumns(time_cols)).drop(
        "window_end"
    )


def audit_user_sessions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    options: StreamOptions | None = None,
    *,
    gap_ms: int = 5 * SECOND_MS,
) -> DataFrame:
    """Sessionize each user's audit messages, splitting on inactivity longer than ``gap_ms``.

    A session is appended to ``sessions`` once it closes, with its count and event time range.
    Messages are pre-aggregated into ``gap_ms`` buckets to spread high-volume users across tasks.
    """
    job = StreamJob(
        "audit_user_sessions", spark, source, output, options, gap_ms=gap_ms
    )
    arrival_us = unix_micros("arrived_at")
    gap_us = gap_ms * 1_000
    aggs = {
        "first": (F.min, arrival_us),
        "last": (F.max, arrival_us),
        **_count_and_range_aggs(),
    }
    buckets = WindowedStream(
        job, AUDIT_TOPIC, ArrivalWindows(gap_ms), ["user_name"], aggs
    )
    range_aggs = {"min_event_ms": F.min, "max_event_ms": F.max}
    spec = SessionSpec(
        ["user_name"], "first", "last", ["record_count"], gap_us, range_aggs
    )

    span_schema = (
        f"user_name string, first bigint, last bigint, {_COUNT_AND_RANGE_SCHEMA}"
    )
    open_sessions = job.snapshot_table("state/open", span_schema)
    session_schema = "user_name string, session_start timestamp, session_end timestamp"
    sink = job.append_table("sessions", f"{session_schema}, {_COUNT_AND_RANGE_SCHEMA}")
    bounds = {
        "session_start": timestamp_micros("first"),
        "session_end": timestamp_micros(col("last") + gap_us),
    }

    def update_sessions(new_buckets: DataFrame, batch_id: int) -> None:
        spans = open_sessions.read(before=batch_id)
        open_buckets_start_us = buckets.closed_until_ms(batch_id) // gap_ms * gap_us
        has_ended = col("last") + gap_us < open_buckets_start_us
        with cached(
            spec.merge(spans.union(new_buckets.select(spans.columns)))
        ) as merged:
            run_concurrently(
                spark,
                lambda: sink.append(
                    merged.where(has_ended).withColumns(bounds), batch_id
                ),
                lambda: open_sessions.replace(merged.where(~has_ended), batch_id),
            )

    buckets.each_batch(update_sessions)
    job.run()
    result = sink.read()
    if not buckets.has_stragglers:
        return result
    times = {
        "first": unix_micros("session_start"),
        "last": unix_micros("session_end") - gap_us,
    }
    return (
        spec.merge(result.withColumns(times)).withColumns(bounds).select(result.columns)
    )


def user_counts_by_arrival(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    options: StreamOptions | None = None,
    *,
    width_ms: int = 5 * SECOND_MS,
) -> DataFrame:
    """Count each user's audit messages per arrival-time window.

    The decoded stream is registered as the view ``audit_arrivals``. A count is appended to
    ``counts`` once its window closes.
    """
    job = StreamJob(
        "user_counts_by_arrival", spark, source, output, options, width_ms=width_ms
    )
    view = ARRIVALS_VIEW, ["user_name", "entity", "duration", "arrived_at"]
    windows = ArrivalWindows(width_ms)
    aggs = {"record_count": count()}
    counts = WindowedStream(job, AUDIT_TOPIC, windows, ["user_name"], aggs, view=view)
    return counts.run("counts").drop("window_end")


def user_changes_tumbling(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    options: StreamOptions | None = None,
    *,
    width_ms: int = 5 * SECOND_MS,
) -> DataFrame:
    """Sum each user's changes in tumbling windows, appending closed windows to ``tumbling``."""
    job = StreamJob(
        "user_changes_tumbling", spark, source, output, options, width_ms=width_ms
    )
    aggs = {"total_changes": (F.sum, col("change_count"))}
    sums = WindowedStream(
        job, AUDIT_TRAIL, ArrivalWindows(width_ms), ["user_name"], aggs
    )
    return sums.run("tumbling")


def user_changes_sliding_to_topic(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    options: StreamOptions | None = None,
    *,
    width_ms: int = 10 * SECOND_MS,
    slide_ms: int = 5 * SECOND_MS,
) -> DataFrame:
    """Sum each user's changes in tumbling and sliding windows, and publish the sliding sums.

    Writes ``tumbling`` (windows of ``slide_ms``) and ``sliding``, and returns the latter. Each
    tumbling window is the last slide of a sliding window, so one aggregation produces both. A late
    record causes its window's full sum to be republished and appended to ``tumbling`` again.
    """
    if width_ms % slide_ms:
        raise ValueError("width_ms must be a multiple of slide_ms")
    job = StreamJob(
        "user_changes_sliding_to_topic",
        spark,
        source,
        output,
        options,
        width_ms=width_ms,
        slide_ms=slide_ms,
    )
    in_last_slide = unix_millis("arrived_at") >= unix_millis("window.end") - slide_ms
    aggs = {
        "total_changes": (F.sum, col("change_count")),
        "last_slide_records": (F.sum, in_last_slide.cast("int")),
        "last_slide_changes": (F.sum, when(in_last_slide, col("change_count"))),
    }
    tumbling = job.append_table("tumbling", _CHANGE_TOTALS_SCHEMA)
    topic = job.topic()

    def publish(totals: DataFrame, batch_id: int) -> None:
        key = concat_ws(",", unix_millis("window_start"), "user_name")
        tumbling_totals = totals.where("last_slide_records > 0").withColumns(
            {
                "window_start": timestamp_millis(unix_millis("window_end") - slide_ms),
                "total_changes": col("last_slide_changes"),
            }
        )
        run_concurrently(
            spark,
            lambda: topic.append(
                totals.select(key, "message").toDF("key", "value"), batch_id
            ),
            lambda: tumbling.append(tumbling_totals, batch_id),
        )

    windows = ArrivalWindows(width_ms, slide_ms)
    message = _format_change_message()
    sums = WindowedStream(job, AUDIT_TRAIL, windows, ["user_name"], aggs)
    sliding = sums.run("sliding", lambda df: df.withColumn("message", message), publish)
    return sliding.drop("last_slide_records", "last_slide_changes")


def busiest_user_per_minute(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Find the user with the most audit records in each minute, breaking ties by name.

    When a window closes, the per-user counts are appended to ``counts``, and the top user is
    upserted into ``leaders`` along with the record count across all users.
    """
    job = StreamJob("busiest_user_per_minute", spark, source, output, options)
    stream = WindowedStream(
        job,
        AUDIT_TRAIL,
        ArrivalWindows(MINUTE_MS),
        ["user_name"],
        {"record_count": count()},
        only=has_user(),
    )
    counts = job.append_table("counts", _USER_COUNTS_SCHEMA)
    schema = f"{_USER_COUNTS_SCHEMA}, window_records bigint"
    leaders = job.keyed_table("leaders", schema, ["window_start"], lookup_by=[])

    def update_leaders(df: DataFrame, batch_id: int) -> None:
        counts.append(df, batch_id)
        if stream.has_stragglers:
            stored_counts = stream.in_windows_of(counts.read(), df).join(
                df, "window_start", "semi"
            )
            df = stored_counts.groupBy("window_start", "user_name")
            df = df.agg(F.sum("record_count").alias("record_count"))
        top_users = df.groupBy("window_start").agg(
            F.min(struct(-col("record_count"), "user_name"))["user_name"].alias(
                "user_name"
            ),
            F.max("record_count").alias("record_count"),
            F.sum("record_count").alias("window_records"),
        )
        leaders.upsert(top_users, batch_id)

    stream.each_batch(update_leaders)
    job.run()
    return leaders.read()


def audit_wall_clock_windows(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    options: StreamOptions | None = None,
    *,
    width_ms: int = 5 * SECOND_MS,
) -> DataFrame:
    """Count and sum each user's audit records in processing-time windows.

    This measures the job's throughput, so results vary between runs. Records in a micro-batch
    share its start time, and a backlog is processed in batches of bounded size. The ``windows``
    table includes the currently open window.
    """
    job = StreamJob(
        "audit_wall_clock_windows", spark, source, output, options, width_ms=width_ms
    )
    records = job.read(AUDIT_TRAIL).withColumn("processed_at", current_timestamp())
    totals = aggregate_by_window(
        records.withWatermark(
            "processed_at", f"{job.options.clock_tolerance_ms} milliseconds"
        ),
        ArrivalWindows(width_ms).window("processed_at"),
        ["user_name"],
        {
            "record_count": count(),
            "total_duration": (F.sum, col("duration")),
            "total_changes": (F.sum, col("change_count")),
        },
    )
    windows = job.upsert("windows", totals, ["window_start", "user_name"])
    job.run()
    return windows.read()


def _format_change_message() -> Column:
    """Format as ``2021-03-01 08:00:00.0,2021-03-01 08:00:10.0,USER,SUM``; nulls become ``null``."""
    bounds = (
        concat(utc_text(col(f"window_{side}")), lit(".0")) for side in ("start", "end")
    )
    values = (col(name).cast("string") for name in ("user_name", "total_changes"))
    return concat_ws(",", *bounds, *(coalesce(value, lit("null")) for value in values))


def _count_and_range_aggs() -> dict[str, AggregateSpec]:
    return {
        "record_count": count(),
        "min_event_ms": (F.min, col("event_ms")),
        "max_event_ms": (F.max, col("event_ms")),
    }
