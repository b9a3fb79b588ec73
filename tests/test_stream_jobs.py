"""Test stream job emission timing, state and side outputs against hand-checked rows."""

import os
import time

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_rows_equal, collect_rows, count_spark_jobs
from tests.inputs import (
    timestamp_at,
    make_audit_line,
    audit_message,
    audit_record,
    ms,
    write_tables,
)
from tidetable.plans.catalog import JOBS
from tidetable.session import meanwhile
from tidetable.sinks.batch_tables import AppendTable, KeyedTable
from tidetable.sources.tables import (
    AUDIT_FILE_LINES,
    AUDIT_MESSAGES,
    AUDIT_TRAIL,
    BROWSER_FILE_LINES,
    ORDER_FILE_LINES,
)
from tidetable.streaming.options import StreamOptions, StopCondition


@pytest.fixture
def run(spark, tmp_path, output):
    """Return a function that appends input rows and runs a job to process them."""

    def write_and_run(job, tables, parameters=(), **options):
        source = write_tables(tmp_path, tables)
        return JOBS[job](
            spark, source, output, StreamOptions(**options), **dict(parameters)
        )

    return write_and_run


def test_emits_window_when_watermark_passes_or_input_ends(run):
    def run_windows(*seconds, **options):
        records = {AUDIT_TRAIL: [audit_record(second) for second in seconds]}
        return run("user_changes_tumbling", records, **options).drop(
            "window_end", "user_name"
        )

    assert_rows_equal(run_windows(0, 4.9), [])
    assert_rows_equal(run_windows(5, 6), [(timestamp_at(0), 2)])
    assert_rows_equal(
        run_windows(9, until=StopCondition.END_OF_INPUT),
        [(timestamp_at(0), 2), (timestamp_at(5), 3)],
    )


@pytest.mark.parametrize("job", ["user_counts_by_arrival", "audit_user_sessions"])
def test_rerun_after_end_of_input_is_idempotent_and_counts_new_records(run, job):
    emitted_rows = collect_rows(
        run(job, {AUDIT_MESSAGES: [audit_message(0)]}, until=StopCondition.END_OF_INPUT)
    )
    assert_rows_equal(run(job, {}, until=StopCondition.END_OF_INPUT), emitted_rows)
    resumed_df = run(job, {AUDIT_MESSAGES: [audit_message(1), audit_message(20)]})
    assert_rows_equal(resumed_df.select("record_count"), [(2,), (1,)])


def test_resume_requires_same_job_and_parameters(run):
    run("audit_delete_alerts", {AUDIT_FILE_LINES: []})
    with pytest.raises(ValueError, match="was started as"):
        run("audit_running_duration", {})
    with pytest.raises(ValueError, match="'within_ms': 10000"):
        run("audit_delete_alerts", {}, {"within_ms": 5})


def test_end_of_input_processes_all_rate_limited_batches(run, tmp_path):
    for second in (0, 10, 20):
        write_tables(tmp_path, {AUDIT_TRAIL: [audit_record(second)]})
        time.sleep(0.02)
    sums_df = run(
        "user_changes_tumbling", {}, until=StopCondition.END_OF_INPUT, batch_limit=1
    )
    assert_rows_equal(
        sums_df.select("window_start"),
        [(timestamp_at(0),), (timestamp_at(10),), (timestamp_at(20),)],
    )


def test_late_record_for_closed_window_is_stored_unchanged_and_counted(run, stored):
    for record in (audit_record(60), audit_record(70), audit_record(62)):
        run("user_changes_tumbling", {AUDIT_TRAIL: [record]})
    sums_df = run("user_changes_tumbling", {}, until=StopCondition.END_OF_INPUT)
    assert_rows_equal(
        sums_df.select("window_start", "total_changes"),
        [(timestamp_at(60), 2), (timestamp_at(70), 1)],
    )
    assert_rows_equal(stored("stragglers"), [record])


def test_file_with_old_modification_time_is_counted_and_published(
    spark, tmp_path, output, stored
):
    source = {"audit_file_lines": tmp_path / "dropped"}
    source["audit_file_lines"].mkdir()
    for second, event_times in {60: [60.5], 90: [90], 59: [60.9, 60.1]}.items():
        file = source["audit_file_lines"] / f"{second}.csv"
        file.write_text(
            "".join(
                f"{make_audit_line(0, happened=event_time)[2]}\n"
                for event_time in event_times
            )
        )
        os.utime(file, (0, ms(second) / 1000))
        counts_df = JOBS["audit_event_counts_to_topic"](spark, source, output)
    assert_rows_equal(counts_df, [(timestamp_at(60), 3, f"{ms(60.9)} = 3")])
    assert_rows_equal(
        stored("topic").select("value"), [(f"{ms(60.5)} = 1",), (f"{ms(60.9)} = 3",)]
    )
    end_of_input_options = StreamOptions(StopCondition.END_OF_INPUT)
    assert (
        JOBS["audit_event_counts_to_topic"](
            spark, source, output, end_of_input_options
        ).count()
        == 2
    )


def test_out_of_order_records_with_equal_timestamps_revise_running_totals(run, stored):
    first = make_audit_line(0, duration=1)
    second = make_audit_line(0, duration=10)
    totals_df = run("audit_running_duration", {AUDIT_FILE_LINES: [second]})
    assert_rows_equal(totals_df, [(second[0], "Ann", 10)])
    totals_df = run("audit_running_duration", {AUDIT_FILE_LINES: [first]})
    assert_rows_equal(totals_df, [(first[0], "Ann", 1), (second[0], "Ann", 11)])
    log_df = stored("running_durations").select("running_duration", "is_revision")
    assert_rows_equal(log_df, [(10, False), (1, False), (11, True)])


def test_processes_backlog_in_size_limited_batches(run, tmp_path):
    for second in (20, 0, 10):
        write_tables(tmp_path, {AUDIT_TRAIL: [audit_record(second)]})
    options = {"batch_bytes": 1, "state_partitions": 2}
    windows_df = run("audit_wall_clock_windows", {}, {"width_ms": 1}, **options)
    assert_rows_equal(windows_df.select("record_count"), [(1,)] * 3)
    assert len(list(tmp_path.glob("output/checkpoints/windows/state/0/[0-9]*"))) == 2


def test_distributes_skewed_user_across_state_partitions(spark, run, output):
    seconds = [i * 7_919 % 4_000 for i in range(4_000)]
    messages = {AUDIT_MESSAGES: [audit_message(second) for second in seconds]}
    options = {"state_partitions": 8, "clock_tolerance_ms": 10**7}
    run("audit_user_sessions", messages, **options)
    state_df = spark.read.load(f"{output}/checkpoints/windows", format="statestore")
    assert max(
        collect_rows(state_df.groupBy("partition_id").count().select("count"))
    ) < (800 / 5,)
    sessions_df = run(
        "audit_user_sessions", {}, until=StopCondition.END_OF_INPUT, **options
    )
    assert_rows_equal(
        sessions_df,
        [("Ann", timestamp_at(0), timestamp_at(4_004), 4_000, ms(0), ms(3_999))],
    )


def test_first_run_rejects_non_empty_output_folder(run, tmp_path):
    (tmp_path / "output" / "summary").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        run("audit_counts_to_files", {AUDIT_FILE_LINES: []})


def test_future_event_time_does_not_close_other_windows(run, spark):
    def run_counts(*messages):
        return run("user_counts_by_event_time", {AUDIT_MESSAGES: messages}).drop(
            "window_end"
        )

    assert_rows_equal(run_counts(audit_message(1), audit_message(1, happened=9e6)), [])
    assert_rows_equal(run_counts(audit_message(9, happened=4)), [])
    assert_rows_equal(
        run_counts(audit_message(10, happened=4)), [(timestamp_at(0), "Ann", 2)]
    )
    assert spark.table("audit_events").columns == [
        "user_name",
        "duration",
        "event_time",
    ]


def test_publishes_counts_and_routes_late_and_invalid_records_to_side_outputs(
    run, stored
):
    lines = [
        make_audit_line(0.5),
        make_audit_line(9, happened=0.1),
        make_audit_line(10, happened=7.9),
    ]
    lines += [make_audit_line(10, happened=9e9), (0, timestamp_at(10), "cut,off")]
    run(
        "audit_event_counts_to_topic",
        {AUDIT_FILE_LINES: lines},
        until=StopCondition.END_OF_INPUT,
    )
    assert_rows_equal(
        stored("topic").select("key", "value"), [(str(ms(0)), f"{ms(0.5)} = 2")]
    )
    assert_rows_equal(
        stored("late").select("event_ms", "watermark_at"), [(ms(7.9), timestamp_at(8))]
    )
    reasons_df = stored("quarantine/audit_file_lines").select("reject_reason")
    assert_rows_equal(reasons_df, [("implausible_time",), ("missing_fields",)])


def test_publishes_sliding_sums_and_stores_tumbling_sums(run, stored):
    records = [
        audit_record(1, user=None, changes=None),
        audit_record(5, user=None, changes=3),
    ]
    run(
        "user_changes_sliding_to_topic",
        {AUDIT_TRAIL: records},
        until=StopCondition.END_OF_INPUT,
    )
    tumbling_df = stored("tumbling").select(
        "window_start", "window_end", "total_changes"
    )
    assert_rows_equal(
        tumbling_df,
        [
            (timestamp_at(0), timestamp_at(5), None),
            (timestamp_at(5), timestamp_at(10), 3),
        ],
    )
    assert_rows_equal(
        stored("topic").select("value"),
        [
            ("2021-03-02 23:57:55.0,2021-03-02 23:58:05.0,null,null",),
            ("2021-03-02 23:58:00.0,2021-03-02 23:58:10.0,null,3",),
            ("2021-03-02 23:58:05.0,2021-03-02 23:58:15.0,null,3",),
        ],
    )


def test_split_writes_both_branches_and_their_counts(run, stored):
    lines = [make_audit_line(0), make_audit_line(1, user="Tom", entity="customer")]
    run(
        "audit_split_and_merge",
        {AUDIT_FILE_LINES: lines},
        until=StopCondition.END_OF_INPUT,
    )
    assert_rows_equal(
        stored("customers").select("user_name", "event_ms"), [("Ann", ms(0))]
    )
    assert_rows_equal(
        stored("sales_reps").select("user_name", "record_count"), [("Tom", 1)]
    )
    labels = [
        f"{branch} Records in Trail : Last 5 secs"
        for branch in ("Customer", "Sales Rep")
    ]
    counts_df = stored("branch_counts").select(
        "window_start", "branch_label", "record_count"
    )
    assert_rows_equal(counts_df, [(timestamp_at(0), label, 1) for label in labels])


def test_changelog_retracts_summary_from_previous_run(run, stored):
    records = [
        audit_record(0, duration=None),
        audit_record(1, entity="Other"),
        audit_record(2),
    ]
    run("customer_activity_changelog", {AUDIT_TRAIL: records[:2]})
    changes_df = run("customer_activity_changelog", {AUDIT_TRAIL: records[2:]})
    summaries_df = changes_df.select("is_add", "record_count", "total_duration")
    assert_rows_equal(summaries_df, [(True, 1, None), (False, 1, None), (True, 2, 1)])
    assert_rows_equal(stored("records"), records)


def test_changelog_does_not_recompute_batch_counts_or_running_totals(spark, run):
    jobs_before = count_spark_jobs(spark)
    run(
        "customer_activity_changelog", {AUDIT_TRAIL: [audit_record(0), audit_record(1)]}
    )
    # Spark jobs: 3 to read and count, 1 for records, 2 for totals and 4 for running totals.
    assert count_spark_jobs(spark) - jobs_before <= 10


def test_changelog_handles_empty_batches_null_users_and_duplicates(run, stored, output):
    assert_rows_equal(run("customer_activity_changelog", {AUDIT_TRAIL: []}), [])
    assert not os.path.exists(f"{output}/records/batch=0")
    non_customer = audit_record(0, entity=None)
    duplicate = audit_record(1, user=None, duration=None)
    assert_rows_equal(
        run("customer_activity_changelog", {AUDIT_TRAIL: [non_customer]}), []
    )

    changes_df = run(
        "customer_activity_changelog", {AUDIT_TRAIL: [duplicate] * 2}
    ).drop("msg_id")
    assert_rows_equal(
        changes_df,
        [(True, None, 1, None), (False, None, 1, None), (True, None, 2, None)],
    )
    assert_rows_equal(stored("records"), [non_customer, duplicate, duplicate])


@pytest.mark.usefixtures("small_slices", "sixteen_tasks")
def test_changelog_distributes_skewed_user_when_late_record_revises_all_totals(
    run, stored
):
    run(
        "customer_activity_changelog",
        {AUDIT_TRAIL: [audit_record(n) for n in range(1, 200)]},
    )
    changes_df = run("customer_activity_changelog", {AUDIT_TRAIL: [audit_record(0)]})
    assert_rows_equal(
        changes_df.where("is_add").select("record_count"), [(n,) for n in range(1, 201)]
    )
    rows_per_file_df = stored("changes").groupBy("_metadata.file_path").count()
    assert max(count for _, count in rows_per_file_df.collect()) < 150


def test_logout_clears_user_state(run, stored):
    def process_action(second, user, action):
        lines = [(second, timestamp_at(second), f"1,{user},{action},{ms(second)}")]
        return run("browser_action_durations", {BROWSER_FILE_LINES: lines})

    process_action(0, "Ann", "ViewLink")
    assert_rows_equal(stored("state/last_actions"), [("Ann", "ViewLink", ms(0))])
    assert_rows_equal(
        process_action(3, "Ann", "Logout"),
        [(0, "Ann", "None", 0), (3, "Ann", "ViewLink", 3000)],
    )
    assert_rows_equal(stored("state/last_actions"), [])


@pytest.mark.parametrize(
    ("table", "method"), [(AppendTable, "append"), (KeyedTable, "upsert")]
)
def test_crash_between_state_and_output_writes_does_not_double_count(
    run, monkeypatch, table, method
):
    def fail_write(*_):
        raise OSError("made-up storage failure")

    run("audit_running_duration", {AUDIT_FILE_LINES: [make_audit_line(0)]})
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(table, method, fail_write)
        run("audit_running_duration", {AUDIT_FILE_LINES: [make_audit_line(1)]})
    totals_df = run("audit_running_duration", {AUDIT_FILE_LINES: [make_audit_line(2)]})
    assert_rows_equal(totals_df.select("running_duration"), [(1,), (2,), (3,)])


def test_window_join_matches_arbitrarily_late_records(run):
    def run_join(line_seconds, message_seconds):
        tables = {
            AUDIT_FILE_LINES: [make_audit_line(second) for second in line_seconds],
            AUDIT_MESSAGES: [audit_message(second) for second in message_seconds],
        }
        return run("audit_feed_window_join", tables).select("window_start")

    assert_rows_equal(run_join([0, 1, 60], []), [])
    assert_rows_equal(run_join([], [4]), [(timestamp_at(0),)] * 2)
    assert_rows_equal(run_join([], [4.5, 30]), [(timestamp_at(0),)] * 4)
    assert_rows_equal(run_join([], [2]), [(timestamp_at(0),)] * 6)


def test_records_with_same_arrival_time_in_different_batches_are_not_late(run, stored):
    for record in (
        audit_record(10),
        audit_record(10, happened=0),
        audit_record(11, happened=0),
    ):
        counts_df = run("audit_counts_by_observed_watermark", {AUDIT_TRAIL: [record]})
    assert_rows_equal(counts_df, [(timestamp_at(0), 1, 1), (timestamp_at(10), 1, 0)])
    assert_rows_equal(
        stored("late").select("arrived_at", "closed_at"),
        [(timestamp_at(11), timestamp_at(10))],
    )


def test_late_record_merges_two_sessions_across_midnight(run):
    run(
        "audit_event_time_sessions",
        {AUDIT_TRAIL: [audit_record(114), audit_record(124)]},
    )
    sessions_df = run(
        "audit_event_time_sessions", {AUDIT_TRAIL: [audit_record(900, happened=119)]}
    )
    assert_rows_equal(sessions_df, [("Ann", ms(114), ms(124), 3, 3)])


def test_late_delete_revises_gap_of_next_delete(run):
    def run_gaps(*event_times):
        deletes = [
            audit_record(200, happened=event_time, operation="Delete")
            for event_time in event_times
        ]
        return run("delete_alerts_in_event_order", {AUDIT_TRAIL: deletes}).select(
            "gap_ms"
        )

    assert_rows_equal(run_gaps(114, 123), [(9_000,)])
    assert_rows_equal(run_gaps(116, 123), [(2_000,), (7_000,)])


def test_gap_overflowing_int64_alerts_only_when_negative(run):
    event_times = [-(2**63), 2**63 - 1, -(2**63)]
    lines = [
        (n, timestamp_at(n), f"1,Ann,Customer,Delete,{event_ms},1,1")
        for n, event_ms in enumerate(event_times)
    ]
    assert_rows_equal(
        run("audit_delete_alerts", {AUDIT_FILE_LINES: lines}), [(2, "Ann", None)]
    )


def test_upsert_reassigns_order_and_removes_customer_without_orders(run):
    def upsert_order(second, text):
        lines = [(second, f"{second}.csv", 2, timestamp_at(second), text)]
        return run("customer_summary_upsert_stream", {ORDER_FILE_LINES: lines})

    upsert_order(1, "7,Ann,Mouse,x,1,0.1,")
    assert_rows_equal(upsert_order(3, "7,Tom,Mouse,x,2,0.1,"), [("Tom", 1, 0.2)])
    assert_rows_equal(upsert_order(2, "7,Overtaken,Mouse,x,1,5,"), [("Tom", 1, 0.2)])


def test_deduplicated_output_is_valid_input_for_batch_and_stream_jobs(
    spark, run, output
):
    original = audit_record(0, user=None)
    duplicate = audit_record(9e6, happened=0, user=None)
    run("audit_drop_redeliveries", {AUDIT_TRAIL: [original]})
    assert_rows_equal(
        run("audit_drop_redeliveries", {AUDIT_TRAIL: [duplicate]}), [original]
    )

    deduplicated_source = {"audit_trail": f"{output}/first_deliveries"}
    profile_df = JOBS["audit_lateness_profile"](
        spark, deduplicated_source, delays_seconds=[0]
    )
    assert_rows_equal(profile_df, [(0, 1, 0, 0.0)])
    assert_rows_equal(
        JOBS["customer_activity_totals"](spark, deduplicated_source), [(None, 1, 1)]
    )
    assert_rows_equal(
        JOBS["audit_drop_redeliveries"](spark, deduplicated_source), [original]
    )


def test_deduplication_is_computed_once_for_output_and_state(spark, run):
    jobs_before = count_spark_jobs(spark)
    run(
        "audit_drop_redeliveries",
        {AUDIT_TRAIL: [audit_record(0), audit_record(1, happened=0)]},
    )
    # Spark jobs: 1 shuffle, 1 cache materialization and 2 writes.
    assert count_spark_jobs(spark) - jobs_before <= 4


def test_deduplicates_edge_case_records_across_state_compaction(run, stored, output):
    null_record = (0, timestamp_at(0), *[None] * 7)
    late_record = audit_record(5, happened=1)
    new_record = audit_record(7)
    early_record = audit_record(2, happened=1)
    assert_rows_equal(run("audit_drop_redeliveries", {AUDIT_TRAIL: []}), [])
    for _ in range(KeyedTable.MERGE_FACTOR - 1):
        run(
            "audit_drop_redeliveries",
            {AUDIT_TRAIL: [null_record, null_record, late_record]},
        )
    deduplicated_df = run(
        "audit_drop_redeliveries",
        {AUDIT_TRAIL: [null_record, early_record, new_record]},
    )
    assert_rows_equal(deduplicated_df, [null_record, early_record, new_record])
    assert_rows_equal(
        stored("first_deliveries"), [null_record, late_record, new_record]
    )
    assert os.path.exists(f"{output}/state/seen/batches=000000000000-000000000007")


def test_live_tail_skips_initial_backlog_but_reads_messages_published_during_downtime(
    run,
):
    lower_id = audit_message(1)
    backlog = audit_message(0)
    simultaneous = audit_message(0)
    assert_rows_equal(run("audit_topic_live_tail", {AUDIT_MESSAGES: [backlog]}), [])
    published = [simultaneous, lower_id, audit_message(-0.1)]
    tail_df = run("audit_topic_live_tail", {AUDIT_MESSAGES: published})
    assert_rows_equal(tail_df.select("msg_id"), [message[:1] for message in published])


def test_wall_clock_windows_assign_all_records_by_processing_time(run):
    start_time = time.time()
    run("audit_wall_clock_windows", {AUDIT_TRAIL: [audit_record(0), audit_record(900)]})
    windows_df = run(
        "audit_wall_clock_windows", {AUDIT_TRAIL: [audit_record(901, changes=5)]}
    )
    bounds = ["min(unix_seconds(window_end))", "max(unix_seconds(window_start))"]
    ((first_end, last_start),) = collect_rows(windows_df.selectExpr(*bounds))
    assert start_time < first_end and last_start <= time.time()
    assert_rows_equal(
        windows_df.selectExpr("sum(record_count)", "sum(total_changes)"), [(3, 7)]
    )


def test_wall_clock_mode_closes_windows_while_source_is_idle(spark, tmp_path, output):
    folder = tmp_path / "dropped"
    folder.mkdir()
    options = StreamOptions(
        StopCondition.STOPPED, poll_interval_ms=200, wall_clock=True
    )

    def run_stream():
        JOBS["audit_counts_to_files"](
            spark, {"audit_file_lines": folder}, output, options
        )

    def read_summary():
        return "".join(
            part.read_text() for part in tmp_path.glob("output/summary/batch=*/part-*")
        )

    with meanwhile(spark, run_stream):
        (folder / ".next").write_text(f"{make_audit_line(0)[2]}\n" * 3)
        (folder / ".next").rename(folder / "first.csv")
        deadline = time.time() + 90
        while not read_summary() and time.time() < deadline:
            time.sleep(0.2)
        for query in spark.streams.active:
            query.stop()
    assert read_summary().endswith(",3)\n")
