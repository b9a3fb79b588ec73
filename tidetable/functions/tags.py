"""Column expressions for order tags, which are stored as a colon-delimited string."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, array_remove, lit, rtrim, split, when

TAG_SEPARATOR = ":"


def listed_tags(tags: Column) -> Column:
    """Split tags into an array, keeping duplicates and dropping only trailing empty tags.

    An untagged order (empty string) yields one empty tag, so it still appears in tag listings.
    Returns null if the input is null or contains only colons.
    """
    trimmed_tags = rtrim(tags, lit(TAG_SEPARATOR))
    return when((tags == "") | (trimmed_tags != ""), split(trimmed_tags, TAG_SEPARATOR))


def distinct_tags(tags: Column) -> Column:
    """Return an array of the distinct non-empty tags."""
    return array_remove(array_distinct(split(tags, TAG_SEPARATOR)), "")
