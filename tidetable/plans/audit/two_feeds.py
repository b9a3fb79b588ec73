"""Streaming jobs that join or union two feeds."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, timestamp_millis

from tidetable.functions.numbers import floor_to
from tidetable.functions.times import SECOND_MS, utc_day
from tidetable.plans.audit.columns import has_event_time, has_user
from tidetable.sources.tables import AUDIT_TRAIL, BROWSER_EVENTS, Source
from tidetable.streaming.feeds import AUDIT_FOLDER, AUDIT_TOPIC
from tidetable.streaming.job import StreamJob
from tidetable.streaming.options import StreamOptions
from tidetable.streaming.state import add_totals
from tidetable.streaming.window_join import window_join


def audit_feed_window_join(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    options: StreamOptions | None = None,
    *,
    width_ms: int = 5 * SECOND_MS,
) -> DataFrame:
    """Join audit folder lines to topic messages on user and arrival-time window.

    Each match is appended to ``pairs`` as soon as both sides have arrived.
    """
    job = StreamJob(
        "audit_feed_window_join", spark, source, output, options, width_ms=width_ms
    )
    pairs_table = window_join(
        job, "pairs", AUDIT_FOLDER, AUDIT_TOPIC, "user_name", width_ms
    )
    job.run()
    return pairs_table.read()


def audit_feeds_user_totals(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Maintain per-user totals across the audit folder and topic, with a record count per feed.

    Each batch upserts only the changed users into the ``totals`` table.
    """
    job = StreamJob("audit_feeds_user_totals", spark, source, output, options)
    combined_df = _union_with_source_flag(
        AUDIT_FOLDER.stream(job), AUDIT_TOPIC.stream(job), "user_name", "duration"
    )
    user_totals = combined_df.groupBy("user_name").agg(
        count_if("is_first").alias("file_records"),
        count_if(~col("is_first")).alias("topic_records"),
        F.sum("duration").alias("total_duration"),
    )
    totals_table = job.upsert("totals", user_totals, ["user_name"])
    for feed in (AUDIT_FOLDER, AUDIT_TOPIC):
        feed.only_quarantine(job)
    job.run()
    return totals_table.read()


def browser_audit_window_activity(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    options: StreamOptions | None = None,
    *,
    width_ms: int = 5 * SECOND_MS,
) -> DataFrame:
    """Compare audit and browser activity per user and event-time window.

    The pair count is the product of the two feeds' counts, which avoids a join. The ``activity``
    table is partitioned by day and updated by late records. It also stores windows that have
    records from only one feed so far; these are excluded from the result.
    """
    job = StreamJob(
        "browser_audit_window_activity",
        spark,
        source,
        output,
        options,
        width_ms=width_ms,
    )
    combined_df = _union_with_source_flag(
        job.read(AUDIT_TRAIL), job.read(BROWSER_EVENTS), "user_name", "event_ms"
    )
    start_ms = floor_to(col("event_ms"), width_ms)
    increments = combined_df.where(has_user() & has_event_time()).select(
        timestamp_millis(start_ms).alias("window_start"),
        "user_name",
        utc_day(start_ms).alias("event_day"),
        col("is_first").cast("bigint").alias("audit_count"),
        (~col("is_first")).cast("bigint").alias("browser_count"),
    )
    keys = ["window_start", "user_name", "event_day"]
    activity_table = job.keyed_table(
        "activity", increments.schema, keys, partition_by=["event_day"]
    )
    job.each_batch(
        "activity", increments, partial(add_totals, activity_table), cache=False
    )
    job.run()
    pair_count = col("audit_count") * col("browser_count")
    return (
        activity_table.read()
        .drop("event_day")
        .withColumn("pair_count", pair_count)
        .where(pair_count > 0)
    )


def _union_with_source_flag(
    first_df: DataFrame, second_df: DataFrame, *columns: str
) -> DataFrame:
    return first_df.select(*columns, lit(True).alias("is_first")).unionByName(
        second_df.select(*columns, lit(False).alias("is_first"))
    )
