"""Running totals per user, and the changelogs and second-level aggregates derived from them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tidetable.functions.times import MINUTE_MS
from tidetable.operators.changelog import to_changelog
from tidetable.operators.joins import join_null_safe
from tidetable.plans.audit.columns import is_customer_record
from tidetable.session import cached, meanwhile, run_concurrently
from tidetable.sinks.batch_tables import IS_REVISION, AppendTable
from tidetable.sources.tables import (
    AUDIT_TRAIL,
    LINE_ARRIVAL_FIELDS,
    MESSAGE_ARRIVAL_FIELDS,
    Source,
    parse_field_types,
)
from tidetable.streaming.feeds import AUDIT_FOLDER
from tidetable.streaming.job import StreamJob
from tidetable.streaming.options import StreamOptions
from tidetable.streaming.state import RunningTotals, add_totals
from tidetable.streaming.windows import ArrivalWindows, WindowedStream, count

_SUMMARY_SCHEMA = "record_count bigint, total_duration bigint"
_REVISION_FIELD = f"{IS_REVISION} boolean"


def audit_running_duration(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    options: StreamOptions | None = None,
) -> DataFrame:
    """For every record in the audit folder, emit the running total of its user's durations.

    Durations are summed in arrival order, and the totals are appended to ``running_durations``.
    """
    job = StreamJob("audit_running_duration", spark, source, output, options)
    state_schema = "user_name string, running_duration bigint"
    state = job.keyed_table("state/totals", state_schema, ["user_name"])
    totals = RunningTotals(job, state, LINE_ARRIVAL_FIELDS)
    sink = job.append_table(
        "running_durations", f"line_id bigint, {state_schema}, {_REVISION_FIELD}"
    )

    def append_running_totals(records: DataFrame, batch_id: int) -> None:
        durations = records.withColumnRenamed("duration", "running_duration")
        with totals.take(durations, batch_id) as running_totals:
            sink.append(running_totals, batch_id)

    AUDIT_FOLDER.each_batch(job, append_running_totals, ["user_name", "duration"])
    job.run()
    return sink.read_revised(["line_id"])


def customer_activity_totals(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Upsert each user's count and total duration of customer operations into ``totals``."""
    job = StreamJob("customer_activity_totals", spark, source, output, options)
    summaries = (
        job.read(AUDIT_TRAIL)
        .where(is_customer_record())
        .groupBy("user_name")
        .agg(
            F.count("*").alias("record_count"),
            F.sum("duration").alias("total_duration"),
        )
    )
    totals = job.upsert("totals", summaries, ["user_name"])
    job.run()
    return totals.read()


def customer_activity_changelog(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Write a changelog of each user's count and total duration of customer operations.

    Each customer record appends the user's new summary (``is_add``) to ``changes``, along with a
    retraction of the previous summary, if any. All incoming records are appended to ``records``.
    """
    job = StreamJob("customer_activity_changelog", spark, source, output, options)
    records_table = job.append_table("records", AUDIT_TRAIL.schema)
    changes = job.append_table(
        "changes",
        f"msg_id bigint, is_add boolean, user_name string, {_SUMMARY_SCHEMA}, {_REVISION_FIELD}",
    )
    write_changelog = _make_changelog_writer(job, MESSAGE_ARRIVAL_FIELDS, changes)

    def process_batch(records: DataFrame, batch_id: int) -> None:
        increments = {"record_count": lit(1), "total_duration": col("duration")}
        customer_records = records.where(is_customer_record()).withColumns(increments)
        with cached(records):
            counts = records.agg(F.count("*"), count_if(is_customer_record()))
            record_count, customer_record_count = counts.first()
            if record_count:
                with meanwhile(spark, lambda: records_table.append(records, batch_id)):
                    write_changelog(customer_records, batch_id, customer_record_count)

    job.each_batch("changes", job.read(AUDIT_TRAIL), process_batch, cache=False)
    job.run()
    return changes.read_revised(["msg_id", "is_add"])


def customer_activity_netted_changelog(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    options: StreamOptions | None = None,
    *,
    width_ms: int = MINUTE_MS,
) -> DataFrame:
    """Write the net change to each user's customer summary per window (one minute by default).

    When a window closes, each user active in it gets one addition in ``changes`` and, unless it
    is their first window, one retraction.
    """
    job = StreamJob(
        "customer_activity_netted_changelog",
        spark,
        source,
        output,
        options,
        width_ms=width_ms,
    )
    changes = job.append_table(
        "changes",
        f"window_start timestamp, user_name string, is_add boolean, {_SUMMARY_SCHEMA}, {_REVISION_FIELD}",
    )
    increments = WindowedStream(
        job,
        AUDIT_TRAIL,
        ArrivalWindows(width_ms),
        ["user_name"],
        {"record_count": count(), "total_duration": (F.sum, col("duration"))},
        only=is_customer_record(),
    )
    increments.run(
        "increments",
        on_totals=_make_changelog_writer(job, "window_start timestamp", changes),
    )
    return changes.read_revised(["window_start", "user_name", "is_add"])


def user_activity_histogram(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Maintain a histogram of users by their exact number of customer operations.

    ``histogram`` is updated incrementally: a user whose count increases moves to another bin, and
    empty bins are deleted. Other users are never recounted.
    """
    job = StreamJob("user_activity_histogram", spark, source, output, options)
    users = job.keyed_table(
        "state/users", "user_name string, record_count bigint", ["user_name"]
    )
    histogram = job.keyed_table(
        "histogram", "record_count bigint, user_count bigint", ["record_count"]
    )

    def update_histogram(records: DataFrame, batch_id: int) -> None:
        batch_counts = records.groupBy("user_name").agg(F.count("*").alias("added"))
        with (
            users.stored_for(batch_counts, batch_id) as stored_counts,
            cached(
                join_null_safe(batch_counts, stored_counts, ["user_name"], "left")
            ) as joined,
        ):
            updated = joined.selectExpr(
                "user_name", "nvl(record_count, 0) + added AS record_count"
            )
            decrements = joined.selectExpr("record_count", "-1 AS user_count").dropna()
            deltas = updated.selectExpr("record_count", "1 AS user_count").union(
                decrements
            )
            run_concurrently(
                spark,
                lambda: users.upsert(updated, batch_id),
                lambda: add_totals(histogram, deltas, batch_id, col("user_count") == 0),
            )

    customer_records = job.read(AUDIT_TRAIL).where(is_customer_record())
    job.each_batch(
        "histogram", customer_records.select("user_name"), update_histogram, cache=False
    )
    job.run()
    return histogram.read()


def _make_changelog_writer(
    job: StreamJob, order_schema: str, changes: AppendTable
) -> Callable[..., None]:
    state = job.keyed_table(
        "state/summaries", f"user_name string, {_SUMMARY_SCHEMA}", ["user_name"]
    )
    summaries = RunningTotals(job, state, order_schema)
    passthrough_cols = [*parse_field_types(order_schema), "user_name", IS_REVISION]

    def write_changelog(
        increments: DataFrame, batch_id: int, row_count: int | None = None
    ) -> None:
        with summaries.take(increments, batch_id, row_count) as running_totals:
            changes.append(
                to_changelog(running_totals, passthrough_cols, state.values), batch_id
            )

    return write_changelog
