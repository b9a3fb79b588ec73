"""Check that every job with a reference SQL query returns the same rows as DuckDB."""

import pytest

from tests.compare import assert_matches_sql, get_reference_sql
from tests.inputs import write_tables
from tidetable.plans.catalog import JOBS
from tidetable.sources.tables import TABLES

pytestmark = pytest.mark.parametrize(
    "job", [name for name in JOBS if get_reference_sql(name)]
)


def make_sql_check(source):
    return lambda spark, job: assert_matches_sql(
        JOBS[job](spark, source), source, get_reference_sql(job)
    )


def test_sample_tables(side_by_side, sample_tables, job):
    side_by_side(make_sql_check(sample_tables), job)


@pytest.mark.usefixtures("small_slices")
def test_edge_case_rows_with_skewed_keys(side_by_side, odd_tables, job):
    assert side_by_side(make_sql_check(odd_tables), job) > 0


def test_empty_tables(side_by_side, tmp_path, job):
    side_by_side(make_sql_check(write_tables(tmp_path, dict.fromkeys(TABLES, ()))), job)
