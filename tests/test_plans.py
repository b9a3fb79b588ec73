"""Check physical plans for column pruning, predicate pushdown and pre-aggregation."""

import re

import pytest

from tests.compare import get_physical_plan
from tidetable.plans.catalog import JOBS
from tidetable.streaming.feeds import AUDIT_FOLDER


def list_plan_operators(df):
    """Return the physical plan's operator names in post-order (children first)."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), flags=re.MULTILINE)


@pytest.mark.parametrize(
    ("job", "in_scan"),
    [
        ("physics_totals", "EqualTo(subject,Physics)"),
        ("student_transcript", "EqualTo(student,Bob)"),
        ("orders_in_date_range", "GreaterThanOrEqual(order_date,2019/11/01)"),
        ("delete_browser_context", "EqualTo(operation_name,Delete)"),
        ("order_totals", "ReadSchema: struct<quantity:int,rate:double>"),
        ("vendor_item_counts", "ReadSchema: struct<product:string,quantity:int>"),
        (
            "audit_lateness_profile",
            "ReadSchema: struct<arrived_at:timestamp,event_ms:bigint>",
        ),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, sample_tables, job, in_scan
):
    assert in_scan in get_physical_plan(JOBS[job](spark, sample_tables))


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        ("order_net_values", 0),
        ("customer_tags", 0),
        ("orders_sorted_first_five", 0),
        ("audit_lateness_profile", 1),
        ("browser_visits", 1),
        ("delete_browser_context", 1),
    ],
)
def test_jobs_avoid_unnecessary_shuffles(spark, sample_tables, job, shuffles):
    assert (
        list_plan_operators(JOBS[job](spark, sample_tables)).count("Exchange")
        == shuffles
    )


def test_orders_are_aggregated_before_vendor_join(spark, sample_tables):
    operators = list_plan_operators(
        JOBS["product_vendor_quantities"](spark, sample_tables)
    )
    assert "HashAggregate" not in operators[operators.index("BroadcastHashJoin") :]


def test_unused_parsed_columns_are_pruned(spark, sample_tables):
    records, _ = AUDIT_FOLDER.read(spark, sample_tables)
    assert " AS user_name" not in get_physical_plan(records.select("arrived_at"))
