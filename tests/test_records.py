"""Test line parsing. All input lines are synthetic, and many are deliberately malformed."""

import random
import re

import pytest

from tests.compare import collect_rows
from tidetable.session import create_local_dataframe
from tidetable.sources.records import parse_csv, parse_feed

FEED_CASES = {
    "1,Ann,2": (1, "Ann", 2),
    '"1","Ann","2"': (1, "Ann", 2),
    '1"2,A"nn,""3': (12, "Ann", 3),
    "+1, Ann ,-0": (1, " Ann ", 0),
    "1,,2": (1, "", 2),
    "1,Ann,2,extra,": (1, "Ann", 2),
    "1,two\nlines,2": (1, "two\nlines", 2),
    "0" * 30 + "7,Ann,2": (7, "Ann", 2),
    "9223372036854775807,Ann,2147483647": (2**63 - 1, "Ann", 2**31 - 1),
    "-9223372036854775808,Ann,-2147483648": (-(2**63), "Ann", -(2**31)),
    None: "no_payload",
    "": "missing_fields",
    "x,Ann": "missing_fields",
    "1\tAnn\t2": "missing_fields",
    ",,": "bad_number",
    "1,Ann,": "bad_number",
    "1,Ann, 2": "bad_number",
    "1,Ann,2\n": "bad_number",
    "1,Ann,2.0": "bad_number",
    "1,Ann,\u0662": "bad_number",
    '1,"Ann,Lee",2': "bad_number",
    "1,Ann,2147483648": "bad_number",
    "9223372036854775808,Ann,2": "bad_number",
}

CSV_CASES = {
    "1,Ann,2.5,x": (1, "Ann", 2.5, "x"),
    '"1","Lee, Ann","-2",""': (1, "Lee, Ann", -2.0, ""),
    '1,5" disk,2,a"': (1, '5" disk', 2.0, 'a"'),
    "1,,2,": (1, "", 2.0, ""),
    "1, Ann\\,2, ": (1, " Ann\\", 2.0, " "),
    "9223372036854775807,Ann,2,x": (2**63 - 1, "Ann", 2.0, "x"),
    None: "no_payload",
    "": "bad_shape",
    "1,Ann,2": "bad_shape",
    "1,Ann,2,x,": "bad_shape",
    '1,"Ann,2,x': "bad_shape",
    '1,"Ann"e,2,x': "bad_shape",
    '1,"a""b",2,x': "bad_shape",
    '"1,Ann,2,x': "bad_shape",
    "id,name,rate,note": "bad_number",
    "1,Ann,,x": "bad_number",
    '1,Ann,"2,5",x': "bad_number",
    "1,Ann,2.,x": "bad_number",
    "1,Ann,1e3,x": "bad_number",
    "1,Ann,NaN,x": "bad_number",
    f"1,Ann,{'9' * 400},x": "bad_number",
}


def get_parse_results(spark, parse, lines, schema):
    parsed = parse(
        create_local_dataframe(spark, [(line,) for line in lines], "line string"),
        "line",
        schema,
    )
    return {
        line: reason or tuple(fields) for line, reason, *fields in collect_rows(parsed)
    }


def test_parse_feed_returns_records_or_reject_reasons(spark):
    assert (
        get_parse_results(
            spark, parse_feed, FEED_CASES, "id bigint, name string, n int"
        )
        == FEED_CASES
    )


def test_parse_csv_returns_records_or_reject_reasons(spark):
    schema = "id bigint, name string, rate double, note string"
    assert get_parse_results(spark, parse_csv, CSV_CASES, schema) == CSV_CASES


def cast_fields(fields):
    """Cast fields to (int32, string, int32), or return "bad_number" if an integer is invalid."""
    numbers = fields[0], fields[2]
    if all(
        re.fullmatch("[+-]?[0-9]+", n) and -(2**31) <= int(n) < 2**31 for n in numbers
    ):
        return int(fields[0]), fields[1], int(fields[2])
    return "bad_number"


def read_feed_line(line):
    fields = line.replace('"', "").split(",")
    return cast_fields(fields) if len(fields) >= 3 else "missing_fields"


def read_csv_line(line):
    fields, rest = [], line + ","
    while rest:
        if rest.startswith('"'):
            field, _, rest = rest[1:].partition('"')
            if not rest.startswith(","):
                return "bad_shape"
            rest = rest[1:]
        else:
            field, _, rest = rest.partition(",")
        fields.append(field)
    return cast_fields(fields) if len(fields) == 3 else "bad_shape"


@pytest.mark.parametrize(
    ("parse", "read_line"), [(parse_feed, read_feed_line), (parse_csv, read_csv_line)]
)
def test_parsers_match_python_reference_on_random_lines(spark, parse, read_line):
    rng = random.Random(4)
    tokens = [
        "7",
        "7",
        "7",
        '"7"',
        "214748364",
        "8",
        "0",
        "-",
        "+",
        '"',
        '"',
        ",",
        " ",
        "a",
        "\n",
    ]

    def make_field():
        return "".join(rng.choices(tokens, k=rng.choice([0, 1, 1, 2, 3])))

    lines = {f"{make_field()},{make_field()},{make_field()}" for _ in range(40_000)}
    expected = {line: read_line(line) for line in lines}
    assert get_parse_results(spark, parse, lines, "a int, b string, c int") == expected
