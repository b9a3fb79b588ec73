"""Check that ordered scans match a Python loop and distribute skewed keys across partitions."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.compare import assert_rows_equal, max_partition_fraction
from tidetable.operators.ordered import KeyedOrder
from tidetable.session import create_local_dataframe

pytestmark = pytest.mark.usefixtures("small_slices")

SCHEMA = "key string, label string, id bigint, amount bigint"


def make_rows(seed):
    """Return sorted rows that include null keys, null amounts and labels sharing a long prefix."""
    choose = random.Random(seed).choice
    keys = ["hot"] * 4 + [None] * 3 + ["", "a"]
    labels = ["a", "x" * 99 + "1", "x" * 99 + "2"]
    rows = [
        (choose(keys), choose(labels), n, choose([None, None, -3, 8]))
        for n in range(900)
    ]
    return sorted(
        [*rows, ("single", "a", 0, None)], key=lambda row: (repr(row[0]), row[1:3])
    )


def group_by_key(rows):
    return [list(group) for _, group in groupby(rows, key=lambda row: row[0])]


def with_running_sums(rows):
    total = None
    for row in rows:
        previous_total = total
        total = total if row[3] is None else (total or 0) + row[3]
        yield *row, total, previous_total


@pytest.mark.parametrize(
    "planned_on", [make_rows(1), make_rows(2), []], ids=["own", "other", "no"]
)
def test_scans_are_exact_regardless_of_slice_boundaries(spark, planned_on):
    rows = make_rows(1)
    df = create_local_dataframe(spark, rows, SCHEMA)
    order = KeyedOrder(
        create_local_dataframe(spark, planned_on, SCHEMA), ["key"], ["label", "id"]
    )

    expected_sums = [
        row for group in group_by_key(rows) for row in with_running_sums(group)
    ]
    assert_rows_equal(order.running(df, total=(F.sum, col("amount"))), expected_sums)
    expected_lags = [
        (*row, group[index - 1][3] if index else None)
        for group in group_by_key(rows)
        for index, row in enumerate(group)
    ]
    assert_rows_equal(order.previous(df, earlier="amount"), expected_lags)


@pytest.mark.parametrize("run_length", [1, 3, 50, 1_000])
def test_runs_are_numbered_and_aggregated_across_slices(spark, run_length):
    df = spark.range(400).selectExpr("CAST(NULL AS string) AS key", "id")
    runs = KeyedOrder(df, ["key"], ["id"]).runs(
        df, col("id") % run_length > 0, "run_no", last_id=(F.max, col("id"))
    )
    ends = [min(start + run_length, 400) - 1 for start in range(0, 400, run_length)]
    assert_rows_equal(
        runs, [(None, run_no, end) for run_no, end in enumerate(ends, start=1)]
    )


def test_order_is_global_without_partition_keys(spark):
    rows = [("", "", n, n % 7) for n in range(500)]
    df = create_local_dataframe(spark, rows, SCHEMA)
    running_sums = KeyedOrder(df, [], ["id"]).running(df, total=(F.sum, col("amount")))
    assert_rows_equal(running_sums, with_running_sums(rows))


@pytest.mark.usefixtures("sixteen_tasks")
def test_skewed_key_with_tied_timestamps_is_distributed_across_partitions(spark):
    df = spark.range(50_000).selectExpr("'hot' AS key", "0 AS instant", "id")
    order = KeyedOrder(df, ["key"], ["instant", "id"])
    assert not order.has_heavy_ties
    assert max_partition_fraction(order.previous(df, earlier="id")) < 0.15


def test_skew_from_duplicate_sort_keys_is_detected(spark):
    df = spark.range(3_000).selectExpr("'hot' AS key", "if(id % 3 = 0, 7, id) AS id")
    assert KeyedOrder(df, ["key"], ["id"]).has_heavy_ties
