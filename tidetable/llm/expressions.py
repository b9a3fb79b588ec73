"""Column expression helpers that Spark SQL does not provide."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, even if ``body`` uses it per array element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def indices(array: Column) -> Column:
    """Return the zero-based indices of an array's elements."""
    return transform(array, lambda _, index: index)
