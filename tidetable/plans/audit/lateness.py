"""Watermarked event-time window aggregations and late record handling."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    unix_millis,
)

from tidetable.functions.times import SECOND_MS, utc_day, window_end_ms, window_start
from tidetable.plans.audit.columns import has_event_time
from tidetable.sinks.batch_tables import AppendTable
from tidetable.sources.readers import read_table
from tidetable.sources.tables import (
    AUDIT_FIELDS,
    AUDIT_TRAIL,
    LINE_ARRIVAL_FIELDS,
    LINE_ARRIVAL_ORDER,
    Source,
)
from tidetable.streaming.feeds import AUDIT_FOLDER, AUDIT_TOPIC
from tidetable.streaming.job import StreamJob
from tidetable.streaming.options import StreamOptions
from tidetable.streaming.state import add_totals
from tidetable.streaming.watermarks import (
    ArrivalWatermarkWindows,
    EventWatermarkWindows,
)
from tidetable.streaming.windows import WindowedStream, count

# Watermark delay: how long an event-time window waits for out-of-order records.
GRACE_PERIOD_MS = 2 * SECOND_MS
FOLDER_WINDOWS = ArrivalWatermarkWindows(
    SECOND_MS, tick_ms=10 * SECOND_MS, grace_ms=GRACE_PERIOD_MS
)
TOPIC_WINDOWS = ArrivalWatermarkWindows(
    5 * SECOND_MS, tick_ms=5 * SECOND_MS, grace_ms=GRACE_PERIOD_MS
)

EVENTS_VIEW = "audit_events"

_LATE_RECORDS_SCHEMA = (
    f"line_id bigint, arrived_at timestamp, {AUDIT_FIELDS}, "
    "window_start timestamp, watermark_at timestamp"
)
_PER_SECOND_COUNTS_SCHEMA = (
    "event_day date, window_start timestamp, on_time_count bigint, late_count bigint"
)


def audit_late_records(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Capture audit folder records that arrive after their one-second event-time window closes.

    Full records are stored in the ``late`` table for later processing. The result shows each
    record's window and the watermark at the time it arrived.
    """
    job = StreamJob("audit_late_records", spark, source, output, options)
    late_table = job.append_table("late", _LATE_RECORDS_SCHEMA)
    AUDIT_FOLDER.with_event_time().each_batch(
        job, partial(_append_late_records, late_table)
    )
    job.run()
    return late_table.read().select(
        "line_id", "user_name", "event_ms", "window_start", "watermark_at"
    )


def audit_event_counts_to_topic(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Count audit folder records per second of event time and publish the counts to a topic.

    Messages have the format ``EVENT_MS = COUNT``, using the event time of the first record to
    arrive in the window. Closed windows are written to ``counts``, which is returned, and late
    records to ``late``.
    """
    job = StreamJob("audit_event_counts_to_topic", spark, source, output, options)
    late_table = job.append_table("late", _LATE_RECORDS_SCHEMA)
    topic = job.topic()
    # The cast pins field nullability, which must not change in the stored state schema.
    arrival_struct = struct(*LINE_ARRIVAL_ORDER, "event_ms").cast(
        f"struct<{LINE_ARRIVAL_FIELDS}, ms bigint>"
    )
    aggregations = {"record_count": count(), "first": (F.min, arrival_struct)}
    message = concat_ws(" = ", "first.ms", "record_count")

    def publish_counts(totals: DataFrame, batch_id: int) -> None:
        messages = totals.selectExpr(
            "string(unix_millis(window_start)) AS key", "message AS value"
        )
        topic.append(messages, batch_id)

    windowed_stream = WindowedStream(
        job, AUDIT_FOLDER.with_event_time(), FOLDER_WINDOWS, [], aggregations
    )
    counts = windowed_stream.run(
        "counts",
        finish=lambda df: df.withColumn("message", message),
        on_totals=publish_counts,
        on_records=partial(_append_late_records, late_table),
    )
    return counts.drop("window_end", "first")


def audit_count_corrections(spark: SparkSession, source: Source) -> DataFrame:
    """Return corrected counts for windows whose published count excluded late records.

    This reconciles the output of ``audit_event_counts_to_topic`` with the full data. A
    ``published_count`` of 0 means that no message was sent for that window.
    """
    records, _ = AUDIT_FOLDER.read(spark, source)
    is_late = FOLDER_WINDOWS.is_late()
    return (
        records.where(has_event_time())
        .groupBy(
            window_start(col("event_ms"), FOLDER_WINDOWS.width_ms).alias("window_start")
        )
        .agg(
            count_if(~is_late).alias("published_count"),
            count_if(is_late).alias("late_count"),
            F.count("*").alias("record_count"),
        )
        .where("late_count > 0")
    )


def user_counts_by_event_time(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Count audit messages per user and five-second event-time window, dropping late messages.

    The on-time stream is registered as the ``audit_events`` view. A window is appended to
    ``counts`` once the watermark passes it.
    """
    job = StreamJob("user_counts_by_event_time", spark, source, output, options)
    feed = AUDIT_TOPIC.with_event_time()
    aggregations = {"record_count": count()}
    view = EVENTS_VIEW, ["user_name", "duration", "event_time"]
    return WindowedStream(
        job, feed, TOPIC_WINDOWS, ["user_name"], aggregations, view=view
    ).run("counts")


def audit_counts_by_observed_watermark(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    options: StreamOptions | None = None,
    *,
    grace_ms: int = GRACE_PERIOD_MS,
) -> DataFrame:
    """Count on-time and late records per second of event time, using a data-driven watermark.

    A record's watermark is the latest time observed in earlier arrivals, minus ``grace_ms``. The
    ``counts`` table is updated incrementally, and late records are appended to ``late``. If an
    earlier arrival is read out of order, any records it makes late are reclassified at that point.
    """
    job = StreamJob(
        "audit_counts_by_observed_watermark",
        spark,
        source,
        output,
        options,
        grace_ms=grace_ms,
    )
    windows = EventWatermarkWindows(
        job, "state/timeline", AUDIT_TRAIL.schema, SECOND_MS, grace_ms
    )
    counts_table = job.keyed_table(
        "counts",
        _PER_SECOND_COUNTS_SCHEMA,
        ["window_start", "event_day"],
        ["event_day"],
    )
    late_table = job.append_table("late", f"{AUDIT_TRAIL.schema}, closed_at timestamp")

    def build_increments(
        records: DataFrame, on_time_delta: int, late_delta: int
    ) -> DataFrame:
        return records.select(
            utc_day(col("event_ms")).alias("event_day"),
            window_start(col("event_ms"), SECOND_MS).alias("window_start"),
            lit(on_time_delta).alias("on_time_count"),
            lit(late_delta).alias("late_count"),
        )

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        with windows.late(batch_df, batch_id) as late_records:
            late_table.append(late_records, batch_id)
        # Count every record as on time, then reclassify the few late ones.
        increments = build_increments(batch_df, 1, 0).union(
            build_increments(late_table.read_batch(batch_id), -1, 1)
        )
        add_totals(counts_table, increments, batch_id)

    records = job.read(AUDIT_TRAIL).where(has_event_time())
    job.each_batch("counts", records, update_counts)
    job.run()
    return counts_table.read().drop("event_day")


def audit_lateness_profile(
    spark: SparkSession,
    source: Source,
    *,
    delays_seconds: Sequence[int] = (0, 2, 5, 10, 60, 600),
) -> DataFrame:
    """Count the audit records that each candidate watermark delay would drop, in a single scan."""
    lateness_ms = unix_millis("arrived_at") - window_end_ms(col("event_ms"), SECOND_MS)
    delay_stats = [
        struct(
            lit(delay).alias("delay_seconds"),
            F.count("*").alias("record_count"),
            count_if(lateness_ms >= delay * SECOND_MS).alias("late_count"),
        )
        for delay in delays_seconds
    ]
    return (
        read_table(spark, source, AUDIT_TRAIL)
        .where(has_event_time())
        .agg(array(*delay_stats).alias("delays"))
        .select(inline("delays"))
        .withColumn("late_share", try_divide("late_count", "record_count"))
    )


def _append_late_records(late: AppendTable, records: DataFrame, batch_id: int) -> None:
    late.append(FOLDER_WINDOWS.late(records), batch_id)
