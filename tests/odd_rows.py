"""Small versions of all tables with a high proportion of edge-case values.

All data is synthetic, including the deliberately malformed lines. Feeds are listed in arrival
order, span a UTC midnight, and are skewed so that one user has a third of the rows.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator, Sequence

from tests.inputs import timestamp_at, ms
from tidetable.sources import tables

INT_MAX, LONG_MAX = 2**31 - 1, 2**63 - 1

_NAMES = ["Bob"] * 4 + ["Ann", "Tom", "bob", " Bob", "", "Zo\u00eb", "Zoe\u0308", None]
_EDGE_CASE_NAMES = [
    "\U0001f600",
    "\uff21",
    "a,b",
    'say "hi"',
    "c:\\",
    "two\r\nlines",
    "null",
    "x" * 1500,
]
_PRODUCTS = ["Mouse"] * 4 + [
    "Keyboard",
    "Webcam",
    "Headset",
    "mouse",
    "Mouse ",
    "Cable",
    "",
    None,
]
_DATES = ["2019/10/31", "2019/11/01", "2019/11/10", "2019/11/11", "2020/02/29"]
_EDGE_CASE_DATES = [
    "2019/11/5",
    "2019/11/31",
    "2019/02/29",
    "2019-11-05",
    "2019/11/05\n",
    "",
    None,
]
_TAGS = ["", ":", "::", "a", "a:b", ":a", "a::b:", "b:b", " a", None]
_EDGE_CASE_DOUBLES = [None, math.nan, math.inf, -math.inf, 0.0, -1.0]
_EDGE_CASE_TIMES = [
    None,
    0,
    -1,
    ms(0) // 1000,
    ms(0) * 1000,
    ms(3e8),
    4 * 10**12,
    4 * 10**12 + 1,
]
_EDGE_CASE_NUMBERS = [
    "",
    " 1",
    "1 ",
    "1\n",
    "1.0",
    "1e3",
    "+7",
    "-0",
    "\u0663",
    "NaN",
    "5.",
    ".5",
]
_BOUNDARY_NUMBERS = [
    str(INT_MAX),
    str(INT_MAX + 1),
    str(-INT_MAX - 1),
    str(LONG_MAX + 1),
    "0" * 30,
]
_ACTIONS = [
    "Login",
    "ViewVideo",
    "ViewVideo",
    "ViewLink",
    "ViewLink",
    "ViewReview",
    "Logout",
]

_random = random.Random(7)


def _pick(
    typical_values: Sequence, edge_cases: Sequence = (None,), odd_share: float = 0.12
):
    return _random.choice(
        edge_cases if _random.random() < odd_share else typical_values
    )


def _order() -> tuple:
    return (
        _pick(range(120), [None, LONG_MAX, -5]),
        _pick(_NAMES, _EDGE_CASE_NAMES, 0.3),
        _pick(_PRODUCTS),
        _pick(_DATES, _EDGE_CASE_DATES, 0.2),
        _pick(range(-1, 9), [None, INT_MAX]),
        _pick([0.25, 19.5, 38.75, 120.0], _EDGE_CASE_DOUBLES),
        _pick(_TAGS),
    )


def _score() -> tuple:
    subject = _pick(["Physics", "Physics", "Math", "Art"], ["physics", "", None])
    scores = (
        _pick([0.0, 0.25, 0.5, 1.0], _EDGE_CASE_DOUBLES),
        _pick([0.5, 1.0, 2.5], _EDGE_CASE_DOUBLES),
    )
    return _pick(_NAMES, _EDGE_CASE_NAMES), subject, *scores


def _random_event_ms(seconds: float) -> int | None:
    return _pick(
        [ms(seconds - lag) for lag in (0, 0, 0.25, 1, 2, 3, 7, 40, -4)],
        _EDGE_CASE_TIMES,
    )


def _make_audit_event(seconds: float) -> tuple:
    return (
        _pick(range(5)),
        _pick(_NAMES, _EDGE_CASE_NAMES),
        _pick(["Customer", "SalesRep"], ["customer", "Customer ", "", None]),
        _pick(["Delete", "Delete", "Create", "Query"], ["delete", "", None]),
        _random_event_ms(seconds),
        _pick(range(1, 11), [None, None, -1, INT_MAX], 0.2),
        _pick(range(1, 5), [None, None, INT_MAX]),
    )


def _make_browser_event(seconds: float) -> tuple:
    action = _pick(_ACTIONS, ["None", "login", "", None])
    return (
        _pick(range(5)),
        _pick(_NAMES, _EDGE_CASE_NAMES),
        action,
        _random_event_ms(seconds),
    )


def _feed(make_record, count: int = 600) -> Iterator[tuple]:
    """Yield (id, arrival time, record), including tied times, window boundaries and duplicates."""
    seconds, records = 0.0, []
    for offset in range(count):
        seconds += _pick([0, 0, 0.25, 0.5, 1], [5, 5, 10, 60, 65], 0.03)
        records.append(_pick([make_record(seconds)], records or [make_record(seconds)]))
        yield 2**40 + offset, timestamp_at(seconds), records[-1]


def _make_feed_line(record: tuple) -> str:
    fields = ["" if value is None else str(value) for value in record]
    if _random.random() < 0.15:
        fields[_random.randrange(len(fields))] = _random.choice(
            _EDGE_CASE_NUMBERS + _BOUNDARY_NUMBERS
        )
    line = ",".join(_random.choice([field, f'"{field}"']) for field in fields)
    malformed_lines = [
        "",
        line[:9],
        line + ",",
        line + ",extra",
        '"' + line,
        line.replace(",", ";"),
    ]
    return _pick([line], malformed_lines, 0.08)


def _add_duplicates(rows: list[tuple]) -> list[tuple]:
    return rows + _random.choices(rows, k=len(rows) // 10)


EDGE_CASE_ROWS = {
    tables.SALES_ORDERS: _add_duplicates([_order() for _ in range(200)]),
    tables.ORDER_FILE_LINES: [
        (
            n,
            f"orders_{n // 25}.csv",
            n % 25 + 1,
            timestamp_at(n // 25 * 5 % 7),
            _make_feed_line(_order()),
        )
        for n in range(500)
    ],
    tables.PRODUCT_VENDOR: [
        ("Mouse", "Acme"),
        ("Mouse", "Acme"),
        ("Mouse", "Birch"),
        ("Keyboard", "Acme"),
        ("Webcam", None),
        ("", ""),
        (None, "Birch"),
        ("Desk\r\nLamp", "acme"),
    ],
    tables.STUDENT_SCORES: [
        *_add_duplicates([_score() for _ in range(200)]),
        ("Ann", "Untested", 0.5, None),
        ("Ann", "Flat", 0.1, 1.0),
        ("Bob", "Flat", 0.1, 2.0),
        ("Tom", "Flat", 0.7, None),
    ],
    tables.AUDIT_TRAIL: [
        (n, time, *record) for n, time, record in _feed(_make_audit_event)
    ],
    tables.AUDIT_MESSAGES: [
        (n, time, _pick([str(n)]), _pick([_make_feed_line(record)], odd_share=0.02))
        for n, time, record in _feed(_make_audit_event)
    ],
    tables.AUDIT_FILE_LINES: [
        (n, time, _make_feed_line(record))
        for n, time, record in _feed(_make_audit_event)
    ],
    tables.BROWSER_EVENTS: [record for _, _, record in _feed(_make_browser_event)],
    tables.BROWSER_FILE_LINES: [
        (n, time, _make_feed_line(record))
        for n, time, record in _feed(_make_browser_event)
    ],
}
