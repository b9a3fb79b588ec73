"""Delete monitoring: alerts on rapid consecutive deletes, and the preceding browser activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, try_subtract

from tidetable.functions.numbers import floor_to
from tidetable.functions.times import MINUTE_MS, SECOND_MS, utc_day
from tidetable.operators.joins import join_as_of
from tidetable.operators.ordered import KeyedOrder
from tidetable.operators.ranking import first_per_group
from tidetable.plans.audit.columns import has_event_time, has_user, is_delete
from tidetable.session import cached, run_concurrently
from tidetable.sinks.batch_tables import IS_REVISION
from tidetable.sources.readers import read_table
from tidetable.sources.tables import (
    AUDIT_TRAIL,
    BROWSER_EVENTS,
    LINE_ARRIVAL_FIELDS,
    MESSAGE_ARRIVAL_ORDER,
    Source,
)
from tidetable.streaming.feeds import AUDIT_FOLDER
from tidetable.streaming.job import StreamJob
from tidetable.streaming.options import StreamOptions
from tidetable.streaming.state import PreviousValues

# Alert when the gap between a user's consecutive deletes is below this threshold.
ALERT_THRESHOLD_MS = 10 * SECOND_MS

_DELETE_KEY_COLUMNS = ["event_ms", "user_name", "audit_id", "event_day"]
_DELETE_SCHEMA = (
    "event_day date, user_name string, event_ms bigint, audit_id bigint, msg_id bigint"
)


def audit_delete_alerts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    options: StreamOptions | None = None,
    *,
    within_ms: int = ALERT_THRESHOLD_MS,
) -> DataFrame:
    """Raise an alert whenever a user deletes again within ``within_ms`` of their last delete.

    Deletes are compared in arrival order, so alerts are appended to ``alerts`` immediately. The
    trade-off is that duplicate or late records also alert, with a zero or negative gap, which
    ``delete_alerts_in_event_order`` avoids. Revisions occur only when a line is read out of
    arrival order; a revision with ``is_alert`` false retracts an alert.
    """
    job = StreamJob(
        "audit_delete_alerts", spark, source, output, options, within_ms=within_ms
    )
    state_schema = "user_name string, event_ms bigint"
    state = job.keyed_table("state/last_deletes", state_schema, ["user_name"])
    last_deletes = PreviousValues(job, state, LINE_ARRIVAL_FIELDS)
    flags = f"is_alert boolean, {IS_REVISION} boolean"
    alerts = job.append_table(
        "alerts", f"line_id bigint, user_name string, gap_ms bigint, {flags}"
    )

    def append_alerts(records: DataFrame, batch_id: int) -> None:
        with last_deletes.take(records.where(is_delete()), batch_id) as lagged:
            alerts.append(
                _with_alert_columns(lagged, within_ms).where(
                    f"is_alert OR {IS_REVISION}"
                ),
                batch_id,
            )

    AUDIT_FOLDER.each_batch(
        job, append_alerts, ["user_name", "operation_name", "event_ms"]
    )
    job.run()
    return alerts.read_revised(["line_id"]).where("is_alert").drop("is_alert")


def delete_alerts_in_event_order(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    options: StreamOptions | None = None,
    *,
    within_ms: int = ALERT_THRESHOLD_MS,
) -> DataFrame:
    """Detect rapid consecutive deletes in event-time order, ignoring redeliveries.

    Deletes are stored in event-time buckets of ``within_ms``. A new delete can only affect its own
    bucket and the next, and depend on the previous one, so each batch reads just those buckets and
    upserts their rows into ``alerts``. Gaps can only shrink, so alerts are never retracted.
    """
    job = StreamJob(
        "delete_alerts_in_event_order",
        spark,
        source,
        output,
        options,
        within_ms=within_ms,
    )
    state = job.keyed_table(
        "state/deletes",
        f"{_DELETE_SCHEMA}, cell_ms bigint, arrived_at timestamp",
        keys=[*_DELETE_KEY_COLUMNS, "cell_ms"],
        partition_by=["event_day"],
        lookup_by=["user_name", "cell_ms"],
    )
    alerts = job.keyed_table(
        "alerts", f"{_DELETE_SCHEMA}, gap_ms bigint", _DELETE_KEY_COLUMNS, ["event_day"]
    )

    def update_alerts(batch: DataFrame, batch_id: int) -> None:
        bucket_starts = array(
            *(col("cell_ms") + offset * within_ms for offset in (-1, 0, 1))
        )
        buckets = _with_time_bucket(batch, explode(bucket_starts)).select(
            "user_name", "cell_ms", "event_day"
        )
        deliveries = batch.unionByName(state.lookup(buckets, batch_id))
        deduplicated = first_per_group(
            deliveries, _DELETE_KEY_COLUMNS, MESSAGE_ARRIVAL_ORDER
        )
        with cached(deduplicated):
            order = KeyedOrder(deduplicated, ["user_name"], ["event_ms", "msg_id"])
            lagged = order.previous(deduplicated, previous_event_ms="event_ms")
            run_concurrently(
                spark,
                lambda: state.upsert(deduplicated, batch_id),
                lambda: alerts.upsert(
                    _with_alert_columns(lagged, within_ms).where("is_alert"), batch_id
                ),
            )

    deletes = job.read(AUDIT_TRAIL).where(is_delete() & has_user() & has_event_time())
    deletes = _with_time_bucket(deletes, floor_to(col("event_ms"), within_ms))
    job.each_batch("alerts", deletes.select(*state.keys, *state.values), update_alerts)
    job.run()
    return alerts.read().select("msg_id", "user_name", "event_ms", "gap_ms")


def delete_browser_context(
    spark: SparkSession, source: Source, *, within_ms: int = MINUTE_MS
) -> DataFrame:
    """Join each delete to the user's latest browser action in the preceding ``within_ms``."""
    deletes = read_table(spark, source, AUDIT_TRAIL).where(is_delete())
    actions = read_table(spark, source, BROWSER_EVENTS).dropna(subset="action_name")
    joined = join_as_of(
        deletes.select("msg_id", "user_name", "event_ms"),
        actions.select("user_name", "event_ms", "action_name"),
        key="user_name",
        time="event_ms",
        probe_id="msg_id",
        within=within_ms,
    )
    return joined.select(
        "msg_id",
        "user_name",
        "event_ms",
        col("latest.action_name").alias("last_action"),
        col("latest.event_ms").alias("last_action_ms"),
    )


def _with_alert_columns(df: DataFrame, within_ms: int) -> DataFrame:
    """Add ``gap_ms`` and ``is_alert``; a negative gap alerts even if it overflows to null."""
    gaps = df.withColumn("gap_ms", try_subtract("event_ms", "previous_event_ms"))
    is_alert = expr(f"(gap_ms < {within_ms} OR event_ms < previous_event_ms) IS TRUE")
    return gaps.withColumn("is_alert", is_alert)


def _with_time_bucket(df: DataFrame, bucket_ms: Column) -> DataFrame:
    return df.withColumn("cell_ms", bucket_ms).withColumn(
        "event_day", utc_day(col("cell_ms"))
    )
