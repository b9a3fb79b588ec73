"""Date and epoch millisecond expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    replace,
    substring_index,
    timestamp_add,
    timestamp_millis,
    unix_seconds,
    when,
)

from tidetable.functions.numbers import floor_to

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Producer event times are valid from 1970 up to this timestamp, in the year 2096.
LATEST_EVENT_MS = 4_000_000_000_000

# Order dates are zero-padded yyyy/MM/dd; the calendar has no year 0.
SLASH_DATE_PATTERN = r"\A(?!0000)[0-9]{4}/[0-9]{2}/[0-9]{2}\z"


def is_valid_event_time(epoch_ms: Column) -> Column:
    """Return whether an event time is in range, rejecting values such as -1 or microseconds."""
    return epoch_ms.between(0, LATEST_EVENT_MS)


def parse_slash_date(text: Column) -> Column:
    """Parse a strict yyyy/MM/dd date, returning null for other formats and invalid dates."""
    iso_text = replace(text, lit("/"), lit("-"))
    return when(text.rlike(SLASH_DATE_PATTERN), iso_text.try_cast("date"))


def window_start(epoch_ms: Column, width_ms: int) -> Column:
    """Return the start timestamp of the epoch-aligned window containing ``epoch_ms``."""
    return timestamp_millis(floor_to(epoch_ms, width_ms))


def window_end_ms(epoch_ms: Column, width_ms: int) -> Column:
    """Return the exclusive end, in ms, of the epoch-aligned window containing ``epoch_ms``."""
    return floor_to(epoch_ms, width_ms) + width_ms


def utc_day(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(floor(epoch_ms / DAY_MS).cast("int"))


def utc_text(instant: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(instant), epoch).cast("string")


def utc_time_of_day(epoch_ms: Column) -> Column:
    """Format epoch milliseconds as ``HH:mm:ss`` in UTC. Accepts any 64-bit value."""
    time_on_epoch_day = timestamp_millis(pmod(epoch_ms, lit(DAY_MS)))
    return substring_index(utc_text(time_on_epoch_day), " ", -1)
