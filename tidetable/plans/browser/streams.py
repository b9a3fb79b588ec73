"""Streaming jobs that read browser event files from a watched folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_subtract, when

from tidetable.functions.times import SECOND_MS
from tidetable.plans.browser.steps import LOGOUT, continues_visit
from tidetable.sinks.batch_tables import IS_REVISION
from tidetable.sources.records import REJECT_REASON
from tidetable.sources.tables import LINE_ARRIVAL_FIELDS, Source
from tidetable.streaming.feeds import BROWSER_FOLDER
from tidetable.streaming.job import StreamJob
from tidetable.streaming.options import StreamOptions
from tidetable.streaming.state import PreviousValues
from tidetable.streaming.windows import ArrivalWindows, WindowedStream, count

# Placeholder for the previous action when an event starts a visit.
NO_ACTION = "None"


def browser_file_ingest(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Stream browser event files into the typed table ``events``, quarantining invalid lines.

    The result has one row per line, with either its parsed fields or its reject reason.
    """
    job = StreamJob("browser_file_ingest", spark, source, output, options)
    lines = BROWSER_FOLDER.ingest(job, "events")
    return lines.select("line_id", REJECT_REASON, *BROWSER_FOLDER.field_names)


def browser_action_counts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    options: StreamOptions | None = None,
    *,
    width_ms: int = 10 * SECOND_MS,
) -> DataFrame:
    """Count browser events by user and action in tumbling arrival-time windows.

    A window's rows are appended to ``counts`` once it closes.
    """
    job = StreamJob(
        "browser_action_counts", spark, source, output, options, width_ms=width_ms
    )
    keys = ["user_name", "action_name"]
    aggregations = {"event_count": count()}
    counts = WindowedStream(
        job, BROWSER_FOLDER, ArrivalWindows(width_ms), keys, aggregations
    )
    return counts.run("counts").drop("window_end")


def browser_action_durations(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Compute the duration of the user's previous action for each browser event.

    Events are processed in arrival order but durations use event time, so an out-of-order event
    has a negative duration. An event that starts a visit reports ``None`` and 0. Rows are appended
    to ``durations``; each user's last action is kept in state until they log out.
    """
    job = StreamJob("browser_action_durations", spark, source, output, options)
    state = job.keyed_table(
        "state/last_actions",
        "user_name string, action_name string, event_ms bigint",
        ["user_name"],
    )
    last_actions = PreviousValues(
        job, state, LINE_ARRIVAL_FIELDS, col("action_name") == LOGOUT
    )
    output_schema = (
        "line_id bigint, user_name string, previous_action string, duration_ms bigint"
    )
    durations = job.append_table("durations", f"{output_schema}, {IS_REVISION} boolean")
    is_same_visit = continues_visit("previous_action_name")
    elapsed_ms = try_subtract("event_ms", "previous_event_ms")
    duration_columns = {
        "previous_action": when(is_same_visit, col("previous_action_name")).otherwise(
            NO_ACTION
        ),
        "duration_ms": when(is_same_visit, elapsed_ms).otherwise(0),
    }

    def append_durations(batch: DataFrame, batch_id: int) -> None:
        with last_actions.take(batch, batch_id) as lagged_events:
            durations.append(lagged_events.withColumns(duration_columns), batch_id)

    BROWSER_FOLDER.each_batch(job, append_durations, state.schema.names)
    job.run()
    return durations.read_revised(["line_id"])
