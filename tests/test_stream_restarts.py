"""Test that stream job results are independent of batch boundaries and restarts."""

import inspect
import os
import random
from pathlib import Path

import pytest

from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    get_reference_sql,
)
from tests.inputs import ms, write_tables
from tests.odd_rows import EDGE_CASE_ROWS
from tidetable.plans.catalog import JOBS
from tidetable.sources.tables import AUDIT_FILE_LINES, AUDIT_MESSAGES, PRODUCT_VENDOR
from tidetable.streaming.options import StreamOptions, StopCondition

STREAM_JOBS = [
    name
    for name, job in JOBS.items()
    if "options" in inspect.signature(job).parameters and get_reference_sql(name)
]


def write_next_batch(
    folder: Path, batch_index: int, num_batches: int, disorder: float = 0
) -> str:
    """Write one batch of each edge-case table; a ``disorder`` fraction of rows may be delayed."""
    batch_rows = {}
    for table, rows in EDGE_CASE_ROWS.items():
        rng = random.Random(table.name)
        on_time_batches = (i * num_batches // len(rows) for i in range(len(rows)))
        arrival_batches = (
            rng.randrange(batch, num_batches) if rng.random() < disorder else batch
            for batch in on_time_batches
        )
        batch_rows[table] = [
            row
            for row, batch in zip(rows, arrival_batches, strict=True)
            if batch == batch_index
        ]
    # The vendor table is static, so write it in full with the first batch.
    batch_rows[PRODUCT_VENDOR] = (
        EDGE_CASE_ROWS[PRODUCT_VENDOR] if batch_index == 0 else []
    )
    return write_tables(folder, batch_rows)


def remove_last_commits(output: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash after a batch wrote its outputs."""
    for commits_dir in output.glob("checkpoints/**/commits"):
        last_batch_id = max(
            int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_matches_reference_sql_after_restarts_out_of_order_input_and_batch_replay(
    side_by_side, tmp_path, job
):
    def check_job(spark, name):
        folder = tmp_path / name / "input"
        output = tmp_path / name / "output"
        batches = (
            write_next_batch(folder, batch_index, 3, disorder=0.3)
            for batch_index in range(3)
        )
        JOBS[name](spark, next(batches), output)
        JOBS[name](spark, next(batches), output)
        remove_last_commits(output)
        result_df = JOBS[name](
            spark, next(batches), output, StreamOptions(StopCondition.END_OF_INPUT)
        )
        assert_matches_sql(result_df, folder, get_reference_sql(name))

    side_by_side(check_job, job)


@pytest.mark.parametrize(
    "job",
    [
        "audit_counts_to_files",
        "audit_event_counts_to_topic",
        "audit_feed_window_join",
        "audit_feeds_user_totals",
        "audit_running_duration",
        "audit_split_and_merge",
    ],
)
def test_batched_backlog_of_large_files_matches_single_batch_result(
    side_by_side, tmp_path, job
):
    def check_job(spark, name):
        folder = tmp_path / name
        write_tables(folder, {AUDIT_MESSAGES: EDGE_CASE_ROWS[AUDIT_MESSAGES]})
        (folder / "audit_file_lines").mkdir()
        for file_index, second in enumerate((0, 0, 12)):
            file = folder / "audit_file_lines" / f"{file_index}.csv"
            file.write_text(
                "\n".join(
                    row[2] for row in EDGE_CASE_ROWS[AUDIT_FILE_LINES][file_index::3]
                )
            )
            os.utime(file, (0, ms(second) / 1000))
        single_batch_rows = collect_rows(JOBS[name](spark, str(folder)))
        spark.conf.set("spark.sql.files.maxPartitionBytes", 4_096)
        assert_rows_equal(
            JOBS[name](spark, str(folder), options=StreamOptions(batch_bytes=1)),
            single_batch_rows,
        )
        assert single_batch_rows

    side_by_side(check_job, job)
