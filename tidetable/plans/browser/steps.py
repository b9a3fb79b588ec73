"""Readers for each user's ordered browser events and the steps (transitions) between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tidetable.functions.times import is_valid_event_time
from tidetable.operators.ordered import KeyedOrder
from tidetable.sources.readers import read_table
from tidetable.sources.tables import BROWSER_EVENTS, Source

# The actions that start and end a visit.
LOGIN = "Login"
LOGOUT = "Logout"


def continues_visit(previous_action_col: str = "previous_action") -> Column:
    """Return whether an event is in the same visit as the previous event.

    For a user's first event the result is null, or false if the event is a login.
    """
    return (col(previous_action_col) != LOGOUT) & (col("action_name") != LOGIN)


def read_history(spark: SparkSession, source: Source) -> tuple[DataFrame, KeyedOrder]:
    """Return the valid events with ``previous_action`` and ``previous_ms``, and their ordering.

    Drops duplicates, events with null fields and events with an out-of-range event time.
    """
    raw_events = read_table(spark, source, BROWSER_EVENTS)
    ordering = KeyedOrder(
        raw_events, ["user_name"], ["event_ms", "event_id", "action_name"]
    )
    events = raw_events.where(is_valid_event_time(col("event_ms"))).dropna()
    if ordering.has_heavy_ties:
        events = events.distinct()
    # Duplicates are adjacent in this ordering, so deduplication needs no extra shuffle.
    lagged_events = ordering.previous(
        ordering.sliced(events),
        previous_ms="event_ms",
        previous_id="event_id",
        previous_action="action_name",
    )
    is_duplicate = expr(
        "event_ms <=> previous_ms AND event_id <=> previous_id AND action_name <=> previous_action"
    )
    return lagged_events.where(~is_duplicate).drop("previous_id"), ordering


def read_steps(spark: SparkSession, source: Source) -> DataFrame:
    """Return the events that continue a visit, with the ``duration_ms`` of the previous action."""
    history, _ = read_history(spark, source)
    duration = col("event_ms") - col("previous_ms")
    return history.where(continues_visit()).withColumn("duration_ms", duration)
