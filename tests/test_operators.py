"""Test iterative estimates, summaries and sessionization against pure-Python reference results."""

import random
from collections import Counter
from statistics import mean

import pytest

from tests.compare import assert_rows_equal, collect_rows
from tidetable.operators import joins
from tidetable.operators.chains import compute_hitting_probabilities
from tidetable.operators.effects import estimate_group_effects
from tidetable.operators.frequent import (
    SUMMARY_SCHEMA,
    update_summary,
    get_frequent_items,
)
from tidetable.operators.ranking import (
    descending_rank,
    is_lower_median,
    value_distribution,
)
from tidetable.operators.sessions import SessionSpec
from tidetable.session import create_local_dataframe, materialize


@pytest.mark.usefixtures("small_slices")
@pytest.mark.parametrize("broadcast_bytes", [0, 2**20], ids=["shuffled", "broadcast"])
def test_group_effects_match_alternating_means(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(5)
    rows = [(rng.choice("aaabcdef"), f"g'{n % 200}", rng.random()) for n in range(600)]
    effects = {group: 0.0 for _, group, _ in rows}
    for _ in range(3):
        levels = {
            m: mean(v - effects[g] for member, g, v in rows if member == m)
            for m in "abcdef"
        }
        effects = {
            g: mean(v - levels[m] for m, group, v in rows if group == g)
            for g in effects
        }

    df = create_local_dataframe(
        spark, rows, "member string, group string, value double"
    )
    assert_rows_equal(estimate_group_effects(df, 3), effects.items())


def test_hitting_probabilities_with_self_loop_and_terminal_state(spark):
    rows = [
        ("a", "goal", 0.5),
        ("a", "a", 0.25),
        ("a", "dead end", 0.25),
        ("b", "a", 1.0),
    ]
    transitions = create_local_dataframe(
        spark, rows, "state string, next_state string, share double"
    )
    probabilities = compute_hitting_probabilities(transitions, "goal", 2)
    assert_rows_equal(
        probabilities, [("a", 1, 0.5), ("a", 2, 0.625), ("b", 1, 0.0), ("b", 2, 0.5)]
    )


def test_frequent_item_error_bounds_hold_when_rare_items_overflow_summary(spark):
    batches = [
        ["steady"] * 12 + [f"{n}-{i % 11}" for i in range(130)] for n in range(4)
    ]
    batches += [["sudden"] * 300, [], ["steady"] * 150]
    summary = spark.createDataFrame([], SUMMARY_SCHEMA)
    for batch in batches:
        items = create_local_dataframe(
            spark, [(item,) for item in batch], "item string"
        )
        summary = materialize(update_summary(summary, items, size=10))
        assert len(summary.first().counters) <= 10

    counts = Counter(item for batch in batches for item in batch)
    frequent_items = collect_rows(get_frequent_items(summary, share=0.18))
    assert {item for item, _, _ in frequent_items} == {"steady", "sudden"}
    for item, upper_bound, total in frequent_items:
        assert total == counts.total()
        assert 0 <= upper_bound - counts[item] <= total / 11


def test_sessions_merge_at_gap_boundary_and_include_nested_spans(spark):
    spans = [("a", 0, 30, 1), ("a", 2, 3, None), ("a", 35, 35, 1), ("a", 41, 41, None)]
    df = create_local_dataframe(
        spark, [*spans, ("b", 38, 38, 5)], "key string, t0 int, t1 int, n int"
    )
    merged = SessionSpec(["key"], "t0", "t1", ["n"], gap=5).merge(df)
    assert_rows_equal(merged, [("a", 0, 35, 2), ("a", 41, 41, None), ("b", 38, 38, 5)])


def test_lower_median_and_rank_gaps_after_ties(spark):
    values = [("even", n) for n in (1, 2, 9, 9)] + [(None, n) for n in (4, 5, 6)]
    distribution = value_distribution(
        create_local_dataframe(spark, values, "key string, x int"), ["key"], "x"
    )
    assert_rows_equal(
        distribution.where(is_lower_median()).select("key", "x"),
        [("even", 2), (None, 5)],
    )
    ranks = distribution.where("key = 'even'").select("x", descending_rank())
    assert_rows_equal(ranks, [(9, 1), (2, 3), (1, 4)])
