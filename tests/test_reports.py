"""Test reports on small synthetic datasets against manually computed results."""

import datetime as dt

import pytest

from tests.compare import assert_rows_equal
from tests.inputs import (
    timestamp_at,
    make_audit_line,
    audit_message,
    audit_record,
    ms,
    write_tables,
)
from tidetable.plans.catalog import JOBS
from tidetable.sources import tables

HOUR = 3_600
MIDNIGHT = 120


def make_browser_events(user, *events):
    return [(1, user, action, ms(MIDNIGHT + second)) for second, action in events]


def make_user_history(user, actions):
    return make_browser_events(user, *enumerate(actions.split()))


def order(customer, product, quantity=1, rate=1.0, order_id=1, day="2019/11/01"):
    return order_id, customer, product, day, quantity, rate, ""


def make_order_lines(*lines):
    return [
        (line_no, "a.csv", line_no, timestamp_at(line_no), line)
        for line_no, line in enumerate(lines, 2)
    ]


CASES = {
    "concurrent_visits": (
        {
            tables.BROWSER_EVENTS: [
                *make_browser_events(
                    "Ann", (10, "Login"), (4 * HOUR - 0.001, "Logout")
                ),
                *make_browser_events("Bob", (HOUR + 5, "Login"), (HOUR + 9, "Logout")),
                *make_browser_events(
                    "Cy", (HOUR + 9, "Login"), (900 * HOUR, "ViewLink")
                ),
            ]
        },
        [
            (timestamp_at(MIDNIGHT + hour * HOUR), started, peak)
            for hour, started, peak in [
                (0, 1, 1),
                (1, 2, 3),
                (2, 0, 1),
                (3, 0, 1),
                (900, 1, 1),
            ]
        ],
    ),
    "browser_funnel": (
        {
            tables.BROWSER_EVENTS: [
                *make_user_history(
                    "Ann", "Login ViewLink ViewVideo Login ViewVideo Other ViewLink"
                ),
                *make_user_history("Bob", "ViewVideo Login Logout ViewVideo Login"),
            ]
        },
        [
            (1, "Login", 4, 2, None),
            (2, "ViewVideo", 2, 1, 0.5),
            (3, "ViewLink", 1, 1, 0.5),
            (4, "ViewReview", 0, 0, 0.0),
            (5, "Logout", 0, 0, None),
        ],
    ),
    "order_corrections": (
        {
            tables.SALES_ORDERS: [
                order("Ann", "Mouse", 2, 5.0),
                order("Bob", "Desk", order_id=9),
            ],
            tables.ORDER_FILE_LINES: make_order_lines(
                "1,Ann,Mouse,2019/11/01,3,5,",
                "1,Ann,Mouse,2019/11/01,3,5,",
                "1,Tom,Mouse,2019/11/01,3,4,",
                "2,New,Desk,2019/11/01,1,1,",
            ),
        },
        [
            (1, 2, timestamp_at(2), None, "quantity", 5.0),
            (1, 4, timestamp_at(4), 3, "customer_name,rate", -3.0),
        ],
    ),
    "order_stream_enrichment": (
        {
            tables.PRODUCT_VENDOR: [
                ("Mouse", "A"),
                ("Mouse", "A"),
                ("Mouse", "B"),
                ("Desk", None),
            ],
            tables.ORDER_FILE_LINES: make_order_lines(
                "1,Ann,Mouse,x,2,10,", "2,Bob,Desk,x,1,7,", "cut"
            ),
        },
        [
            (2, "A", 1, "Ann", "Mouse", 19.0),
            (2, "B", 1, "Ann", "Mouse", 19.0),
            (3, None, 2, "Bob", "Desk", 7.0),
        ],
    ),
    "products_bought_together": (
        {
            tables.SALES_ORDERS: [
                *(order("Ann", product) for product in "aabc"),
                *(order("Bob", product) for product in "ac"),
                order("Bob", "b", quantity=-1),
                order("Cy", "c"),
                order("Di", "c"),
            ]
        },
        [
            ("a", 1, "c", 2, 1.0),
            ("a", 2, "b", 1, 0.5),
            ("b", 1, "a", 1, 1.0),
            ("b", 2, "c", 1, 1.0),
            ("c", 1, "a", 2, 0.5),
            ("c", 2, "b", 1, 0.25),
        ],
    ),
    "vendor_monthly_net_value": (
        {
            tables.PRODUCT_VENDOR: [("Mouse", "A"), ("Mouse", "A"), ("Desk", "A")],
            tables.SALES_ORDERS: [
                order("Ann", "Mouse", 2, 10.0),
                order("Bob", "Desk", 1, 5.0, day="2019/11/30"),
                order("Cy", "Desk", day="2019/11/31"),
            ],
        },
        [("A", dt.date(2019, 11, 1), 2, 25.0, 24.0)],
    ),
    "vendor_top_customers": (
        {
            tables.PRODUCT_VENDOR: [("Mouse", "A"), ("Desk", "A")],
            tables.SALES_ORDERS: [
                *(
                    order(customer, "Mouse", 2)
                    for customer in ("Di", "Cy", "Bob", "Ann")
                ),
                order("Di", "Desk"),
            ],
        },
        [("A", 1, "Di", 3), ("A", 2, "Ann", 2), ("A", 3, "Bob", 2)],
    ),
    "missing_test_score_estimates": (
        {
            tables.STUDENT_SCORES: [
                ("Ann", "Art", 0.0, 1.0),
                ("Bob", "Art", 1.0, 3.0),
                ("Cy", "Art", 0.25, None),
                ("Cy", "Law", 0.5, None),
            ]
        },
        [("Cy", "Art", 0.25, 2, 1.5), ("Cy", "Law", 0.5, 0, None)],
    ),
    "audit_count_corrections": (
        {
            tables.AUDIT_FILE_LINES: [
                make_audit_line(1),
                make_audit_line(9, happened=1.5),
                make_audit_line(10, happened=1.9),
                make_audit_line(10, happened=7.9),
                make_audit_line(10, happened=8),
            ]
        },
        [(timestamp_at(1), 2, 1, 3), (timestamp_at(7), 0, 1, 1)],
    ),
    "feed_reject_summary": (
        {
            tables.AUDIT_FILE_LINES: [
                make_audit_line(0),
                (0, timestamp_at(1), "cut"),
                make_audit_line(MIDNIGHT),
            ],
            tables.AUDIT_MESSAGES: [
                *map(audit_message, (0, 1, 2)),
                (0, timestamp_at(3), None, None),
            ],
        },
        [
            ("audit_file_lines", dt.date(2021, 3, 2), "missing_fields", 1, 2, 0.5),
            ("audit_messages", dt.date(2021, 3, 2), "no_payload", 1, 4, 0.25),
        ],
    ),
    "feed_silences": (
        {tables.AUDIT_TRAIL: [*map(audit_record, (0, 60, 61, 122))]},
        [("audit_trail", timestamp_at(61), timestamp_at(122), 61_000)],
    ),
    "busiest_user_per_minute": (
        {
            tables.AUDIT_TRAIL: [
                *(
                    audit_record(1, user=user)
                    for user in ("Cy", "Cy", "Bob", "Bob", "Ann", None)
                ),
                audit_record(60),
            ]
        },
        [(timestamp_at(0), "Bob", 2, 5), (timestamp_at(60), "Ann", 1, 1)],
    ),
    "user_activity_histogram": (
        {
            tables.AUDIT_TRAIL: [
                *(audit_record(1, user=user) for user in ("Ann", "Ann", "Bob", "Cy")),
                audit_record(2, user="Cy", entity="SalesRep"),
            ]
        },
        [(1, 2), (2, 1)],
    ),
}


@pytest.mark.parametrize("job", CASES)
def test_report_matches_expected_rows(side_by_side, tmp_path, job):
    def check(spark, name):
        rows, expected = CASES[name]
        source = write_tables(tmp_path / name, dict.fromkeys(tables.TABLES, ()) | rows)
        assert_rows_equal(JOBS[name](spark, source), expected)

    side_by_side(check, job)
