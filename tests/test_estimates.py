"""Validate approximations and model predictions against exact results and holdout data."""

import random
from bisect import bisect_left, bisect_right

import pytest

from tests.compare import assert_rows_equal, connect_duckdb, collect_rows
from tests.inputs import timestamp_at, audit_record, ms, write_tables
from tests.odd_rows import EDGE_CASE_ROWS
from tidetable.plans.audit.anomalies import audit_history_outbursts, unusual_audit_users
from tidetable.plans.audit.sketches import approx_active_users, approx_heavy_users
from tidetable.plans.browser.history import QUANTILES, approx_action_duration_quantiles
from tidetable.plans.browser.models import next_action_prediction
from tidetable.plans.browser.sql import BROWSER_STEPS
from tidetable.sources.tables import AUDIT_HISTORY, AUDIT_TRAIL, BROWSER_EVENTS

MIDNIGHT_MS = ms(120)


@pytest.fixture(params=["odd_tables", "larger_tables"])
def source(request):
    return request.getfixturevalue(request.param)


def query(source, sql):
    with connect_duckdb(source) as connection:
        return connection.sql(sql).fetchall()


def check_active_users(result, source):
    counts_sql = """
        SELECT kind, date_trunc(kind, arrived_at::TIMESTAMP), count(*), count(DISTINCT user_name)
        FROM (SELECT *, unnest(['hour', 'day']) AS kind FROM audit_trail)
        WHERE user_name IS NOT NULL GROUP BY ALL ORDER BY ALL
    """
    for actual, exact in zip(
        sorted(collect_rows(result)), query(source, counts_sql), strict=True
    ):
        assert actual[:3] == exact[:3]
        assert abs(actual[3] - exact[3]) <= max(2, 0.05 * exact[3])


def check_heavy_users(result, source):
    counts_sql = "SELECT user_name, count(user_name) FROM audit_trail GROUP BY ALL"
    exact = dict(query(source, counts_sql))
    reported = collect_rows(result)
    total = sum(exact.values())
    assert {user for user, n in exact.items() if n > 0.005 * total} <= {
        row[0] for row in reported
    }
    for user, estimate, reported_total in reported:
        assert reported_total == total
        assert exact[user] >= 0.004 * total
        assert abs(estimate - exact[user]) <= 0.001 * total


SKETCHES = [
    (approx_active_users, check_active_users),
    (approx_heavy_users, check_heavy_users),
]


@pytest.mark.parametrize(("job", "check"), SKETCHES)
def test_sketches_stay_within_error_bounds(spark, source, job, check):
    check(job(spark, source), source)


@pytest.mark.parametrize(("job", "check"), SKETCHES)
def test_sketches_resume_after_restart(spark, tmp_path, output, job, check):
    for batch_index in range(3):
        source = write_tables(
            tmp_path, {AUDIT_TRAIL: EDGE_CASE_ROWS[AUDIT_TRAIL][batch_index::3]}
        )
        result = job(spark, source, output)
    check(result, source)


def test_quantile_rank_error_is_within_half_a_percent(spark, source):
    select_list = "previous_action, list(duration_ms ORDER BY duration_ms)"
    exact = dict(
        query(source, f"SELECT {select_list} FROM ({BROWSER_STEPS}) GROUP BY 1")
    )
    for action, steps, *estimates in collect_rows(
        approx_action_duration_quantiles(spark, source)
    ):
        durations = exact.pop(action)
        assert steps == len(durations)
        for quantile, estimate in zip(QUANTILES.values(), estimates, strict=True):
            assert bisect_left(durations, estimate) / steps <= quantile + 0.005
            assert bisect_right(durations, estimate) / steps >= quantile - 0.005
    assert not exact


def accuracy_gain_over_baseline(spark, source):
    """Return the model's holdout accuracy gain over the most-frequent-next-action baseline."""
    baseline_sql = f"""
        WITH steps AS ({BROWSER_STEPS}), usual AS (
            SELECT previous_action, action_name AS guess FROM steps WHERE event_ms < {MIDNIGHT_MS}
            GROUP BY previous_action, action_name
            QUALIFY 1 = row_number() OVER (PARTITION BY previous_action ORDER BY -count(*), guess)
        )
        SELECT count(*), count(*) FILTER (guess = action_name)
        FROM steps LEFT JOIN usual USING (previous_action) WHERE event_ms >= {MIDNIGHT_MS}
    """
    ((steps, baseline_hits),) = query(source, baseline_sql)
    predictions = next_action_prediction(spark, source)
    assert predictions.dropna().count() == steps
    return (
        predictions.where("actual_action = predicted_action").count() - baseline_hits
    ) / steps


def test_model_beats_baseline_on_holdout_day(spark, larger_tables):
    assert accuracy_gain_over_baseline(spark, larger_tables) > 0.005


def test_model_accuracy_loss_is_bounded_on_random_actions(spark, tmp_path):
    actions = random.Random(2).choices("abcd", weights=[36, 30, 24, 10], k=60_000)
    events = [
        (n, f"u{n // 30}", action, ms(105 + n % 30)) for n, action in enumerate(actions)
    ]
    source = write_tables(tmp_path, {BROWSER_EVENTS: events})
    assert accuracy_gain_over_baseline(spark, source) > -0.005


@pytest.mark.parametrize(("training", "prediction"), [("", None), ("ab", "b")])
def test_predictions_use_only_training_data(spark, tmp_path, training, prediction):
    events = [(1, "Ann", action, ms(n)) for n, action in enumerate(training)]
    events += [(1, "Tom", "new", MIDNIGHT_MS + n) for n in range(3)]
    predictions = next_action_prediction(
        spark, write_tables(tmp_path, {BROWSER_EVENTS: events})
    )
    assert_rows_equal(predictions.select("predicted_action"), [(prediction,)] * 2)


def test_hourly_anomalies_are_flagged_against_per_user_baseline(spark, tmp_path):
    def make_hourly_records(hour, user, count, operation):
        seconds = 120 + 3600 * hour
        return [
            audit_record(seconds, user=user, operation=operation) for _ in range(count)
        ]

    records = make_hourly_records(0, "newcomer", 300, "Delete") + make_hourly_records(
        0, None, 300, "Delete"
    )
    for hour in range(8):
        records += make_hourly_records(hour, "always busy", 200 + 10 * hour, "Delete")
        records += make_hourly_records(
            hour, "Ann", 30, "Delete" if hour == 5 else "Query"
        )
    flagged = unusual_audit_users(spark, write_tables(tmp_path, {AUDIT_TRAIL: records}))
    anomalies = flagged.select(
        "user_name", "hour_start", "measure", "observed", "typical"
    )
    assert_rows_equal(
        anomalies, [("Ann", timestamp_at(120 + 5 * 3600), "deletes", 30, 0.0)]
    )


def test_history_spikes_are_detected_after_deduplication(spark, tmp_path):
    def make_record(hour, second, **overrides):
        return audit_record(120 + 3600 * hour + second, **overrides)[2:]

    records = [
        make_record(hour, second)
        for hour in range(20)
        for second in range(5 + hour % 3)
    ]
    records += [make_record(4, 0)] * 200 + [
        make_record(9, 30, changes=400),
        (None,) * 7,
    ]
    flagged = audit_history_outbursts(
        spark, write_tables(tmp_path, {AUDIT_HISTORY: records})
    )
    anomalies = flagged.select("hour_start", "measure", "observed")
    assert_rows_equal(anomalies, [(timestamp_at(120 + 9 * 3600), "changes", 405)])
