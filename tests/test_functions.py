"""Edge-case tests for column expressions."""

import datetime as dt
import math

import pytest
from pyspark.sql.functions import col

from tests.compare import collect_rows
from tidetable.functions.numbers import finite, floor_to
from tidetable.functions.tags import distinct_tags, listed_tags
from tidetable.functions.times import (
    parse_slash_date,
    utc_day,
    utc_text,
    utc_time_of_day,
)
from tidetable.session import create_local_dataframe


@pytest.fixture
def check(spark):
    def check_cases(function, sql_type, expected):
        input_df = create_local_dataframe(
            spark, [(value,) for value in expected], f"x {sql_type}"
        )
        results = [
            result for (result,) in collect_rows(input_df.select(function(col("x"))))
        ]
        assert results == list(expected.values())

    return check_cases


def test_finite(check):
    check(
        finite,
        "double",
        {1.5: 1.5, math.nan: None, math.inf: None, -math.inf: None, None: None},
    )


def test_floor_to_rounds_toward_negative_infinity(check):
    check(lambda x: floor_to(x, 5), "bigint", {0: 0, 4: 0, 5: 5, -1: -5, -5: -5})


def test_listed_tags_drops_only_trailing_empty_tags(check):
    cases = {
        "a::b:": ["a", "", "b"],
        ":a:a": ["", "a", "a"],
        "": [""],
        "::": None,
        None: None,
    }
    check(listed_tags, "string", cases)


def test_distinct_tags(check):
    check(
        distinct_tags,
        "string",
        {"a::b:a": ["a", "b"], "a: a": ["a", " a"], "": [], None: None},
    )


def test_parse_slash_date_requires_exact_format_and_valid_date(check):
    invalid = [
        "2019/02/29",
        "2019/11/5",
        "2019-11-05",
        " 2019/11/05",
        "2019/11/05\n",
        "0000/01/01",
    ]
    check(
        parse_slash_date,
        "string",
        {"2020/02/29": dt.date(2020, 2, 29)} | dict.fromkeys(invalid),
    )


def test_utc_functions_ignore_session_time_zone(check):
    check(
        utc_day, "bigint", {86_399_999: dt.date(1970, 1, 1), -1: dt.date(1969, 12, 31)}
    )
    check(
        utc_time_of_day,
        "bigint",
        {61_999: "00:01:01", -1: "23:59:59", 2**63 - 1: "07:12:55"},
    )
    check(
        utc_text,
        "timestamp",
        {dt.datetime(2021, 3, 1, 23, 59, 5, 9): "2021-03-01 23:59:05"},
    )
