"""Numeric column expressions that treat invalid values as null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, when


def finite(number: Column) -> Column:
    """Return the number, or null if it is NaN or infinite (Spark orders NaN above infinity)."""
    return when(F.abs(number) < float("inf"), number)


def floor_to(number: Column, step: int) -> Column:
    """Round an integer down to the nearest multiple of ``step``."""
    return number - pmod(number, lit(step))
