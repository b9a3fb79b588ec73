"""Check that joins match brute-force results and broadcast only based on measured size."""

import random

import pytest

from tests.compare import (
    assert_rows_equal,
    max_partition_fraction,
    get_physical_plan,
    collect_rows,
)
from tidetable.operators import joins
from tidetable.session import create_local_dataframe


@pytest.mark.parametrize(("text_length", "is_broadcast"), [(1, True), (5_000, False)])
@pytest.mark.parametrize("own_threshold", ["-1", "10m"])
def test_broadcast_uses_measured_size_regardless_of_auto_broadcast_threshold(
    spark, configure, monkeypatch, text_length, is_broadcast, own_threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", own_threshold)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1_000)
    lookup = create_local_dataframe(
        spark, [(1, "x" * text_length), (2, None)], "id bigint, text string"
    )
    joined = spark.range(2).join(joins.broadcast_if_small(lookup), "id")
    assert ("BroadcastHashJoin" in get_physical_plan(joined)) == is_broadcast
    assert_rows_equal(joined, [(1, "x" * text_length)])


def test_null_safe_join_matches_null_keys(spark):
    left = create_local_dataframe(
        spark, [(None, 1), ("", 2), ("a", 3)], "key string, x int"
    )
    right = create_local_dataframe(spark, [(None, 10), ("a", 30)], "key string, y int")
    assert_rows_equal(
        joins.join_null_safe(left, right, ["key"]), [(None, 1, 10), ("a", 3, 30)]
    )
    assert_rows_equal(
        joins.join_null_safe(left, right, ["key"], "left_anti"), [("", 2)]
    )


@pytest.mark.usefixtures("small_slices", "sixteen_tasks")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_skewed_keys_are_not_shuffled_when_lookup_is_too_large_to_broadcast(
    spark, configure, monkeypatch, how, null_safe
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1_000)
    key_expr = (
        "CASE id % 4 WHEN 0 THEN 8 WHEN 1 THEN NULL WHEN 2 THEN -1 ELSE id END AS key"
    )
    df = spark.range(0, 4_000, numPartitions=10).selectExpr(key_expr, "id")
    lookup = spark.range(2_000).selectExpr("nullif(id, 0) AS key", "-id AS value")

    joined = joins.join_lookup(df, lookup, ["key"], how, null_safe)
    baseline = joins.join_null_safe(
        df, lookup if null_safe else lookup.dropna(), ["key"], how
    )
    assert_rows_equal(joined, collect_rows(baseline))
    assert max_partition_fraction(joined) < 0.15 < max_partition_fraction(baseline)


@pytest.mark.parametrize("max_bytes", [0, 1_000])
def test_prefilter_keeps_each_matching_row_once(spark, monkeypatch, max_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_bytes)
    df = create_local_dataframe(
        spark, [(None, 1), ("a", 2), ("b", 3)], "key string, x int"
    )
    keys_df = create_local_dataframe(
        spark, [(None,), ("a",), ("a",), ("c",)], "key string"
    )
    assert_rows_equal(joins.prefilter_by_keys(df, keys_df), [(None, 1), ("a", 2)])


def test_prefilter_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="different types"):
        joins.prefilter_by_keys(
            spark.range(3), spark.range(3).selectExpr("int(id) AS id")
        )


@pytest.mark.usefixtures("sixteen_tasks")
@pytest.mark.parametrize(
    ("left_size", "right_size"), [(120, 90), (2_000, 1), (1, 2_000)]
)
def test_salted_join_is_exact_and_distributes_skewed_key(spark, left_size, right_size):
    left = list(enumerate(["hot"] * left_size + ["both", None] + ["only left"] * 50))
    right = list(enumerate(["hot"] * right_size + ["both", "both", None, "only right"]))
    joined = joins.join_salted(
        create_local_dataframe(spark, left, "a int, key string"),
        create_local_dataframe(spark, right, "b int, key string"),
        ["key"],
        lane_rows=10,
    )
    assert_rows_equal(
        joined, [(x, a, b) for a, x in left for b, y in right if x and x == y]
    )
    assert max_partition_fraction(joined) < 0.2


@pytest.mark.usefixtures("small_slices")
@pytest.mark.parametrize("copies", [0, 400])
def test_as_of_join_matches_brute_force_search(spark, copies):
    choose = random.Random(3).choice
    keys = ["hot", "hot", "a", None]
    times = [*range(-50, 400), None, 2**63 - 1, -(2**63)]
    events = [(choose(keys), choose(times), choose("abc")) for _ in range(300)]
    events += [("hot", 7, choose("xyz")) for _ in range(copies)] + [
        ("a", -(2**63), "first")
    ]
    probes = [(n, choose(keys), time) for n, time in enumerate(times * 2)] + [
        (-1, "a", 2**63 - 1)
    ]

    def find_latest(key, time):
        if key is None or time is None:
            return None, None
        matches = [
            (t, x)
            for k, t, x in events
            if k == key and t is not None and 0 <= time - t <= 3
        ]
        return min(
            matches, key=lambda event: (-event[0], event[1]), default=(None, None)
        )

    joined = joins.join_as_of(
        create_local_dataframe(spark, probes, "id int, key string, time bigint"),
        create_local_dataframe(spark, events, "key string, time bigint, detail string"),
        key="key",
        time="time",
        probe_id="id",
        within=3,
    )
    assert_rows_equal(
        joined.select("id", "latest.*"), [(n, *find_latest(k, t)) for n, k, t in probes]
    )
