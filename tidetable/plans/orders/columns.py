"""Column expressions for order values, dates and discounts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    map_from_arrays,
    raise_error,
    try_element_at,
)

from tidetable.functions.numbers import finite
from tidetable.functions.times import parse_slash_date

# Default discount per product, as a fraction of the order value.
PRODUCT_DISCOUNTS = MappingProxyType(
    {"Mouse": 0.05, "Keyboard": 0.10, "Webcam": 0.075, "Headset": 0.10}
)

# Default reporting period (inclusive): the first ten days of November 2019.
PERIOD_START_DATE = dt.date(2019, 11, 1)
PERIOD_END_DATE = dt.date(2019, 11, 10)


def finite_rate() -> Column:
    """Return the price per unit, or null if it is NaN or infinite."""
    return finite(col("rate"))


def order_value() -> Column:
    """Return quantity times rate, or null if either is null or the rate is not finite."""
    return col("quantity") * finite_rate()


def order_day() -> Column:
    """Parse the order date, returning null if it is not a valid yyyy/MM/dd string."""
    return parse_slash_date(col("order_date"))


def is_order_date_between(first_day: dt.date, last_day: dt.date) -> Column:
    """Return whether the order date is valid and within the given inclusive range.

    Valid date strings sort chronologically, so the range filter is applied to the raw string.
    Predicate pushdown can then skip Parquet row groups, and only rows in the range are parsed.
    """
    start, end = (day.isoformat().replace("-", "/") for day in (first_day, last_day))
    return col("order_date").between(start, end) & order_day().isNotNull()


def discount(discounts: Mapping[str, float], strict: bool = False) -> Column:
    """Look up the product's discount in a map literal, embedded in the plan to avoid a join.

    A product missing from ``discounts`` gets a discount of 0, or fails the job if ``strict``.
    """
    products = lit(list(discounts)).cast("array<string>")
    discount_rates = lit(list(discounts.values())).cast("array<double>")
    product_discount = try_element_at(
        map_from_arrays(products, discount_rates), "product"
    )
    error = raise_error(
        format_string("no discount is listed for product %s", "product")
    )
    return coalesce(product_discount, error if strict else lit(0.0))
