"""Column expressions for filtering audit records and deriving their event date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from tidetable.functions.times import is_valid_event_time, utc_day


def is_customer_record() -> Column:
    """Return whether a record's entity is a customer."""
    return col("entity") == "Customer"


def is_delete() -> Column:
    """Return whether a record is a delete operation."""
    return col("operation_name") == "Delete"


def has_user() -> Column:
    """Return whether a record has a non-null user name."""
    return col("user_name").isNotNull()


def has_event_time() -> Column:
    """Return whether a record has a valid event time."""
    return is_valid_event_time(col("event_ms"))


def event_day() -> Column:
    """Return a record's UTC event date, or null if it has no valid event time."""
    return when(has_event_time(), utc_day(col("event_ms")))
