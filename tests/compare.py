"""Compare Spark results with expected rows, ignoring row order and with a tolerance for doubles."""

from __future__ import annotations

import datetime as dt
import io
import math
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from importlib import import_module
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tidetable.plans.catalog import JOBS
from tidetable.sources.tables import TABLES

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def get_reference_sql(job: str) -> str | None:
    """Return the reference SQL query for a job, or None if it has none."""
    package = JOBS[job].__module__.rpartition(".")[0]
    return getattr(import_module(f"{package}.sql"), job.upper(), None)


def connect_duckdb(tables_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``tables_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = Path(tables_dir, f"{table.name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {table.name} AS SELECT * FROM '{files}'")
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, converting timestamps to naive UTC."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [tuple(map(_normalize_value, row)) for row in zip(*columns, strict=True)]


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that a DataFrame contains exactly the expected rows, in any order."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, tables_dir: Path | str, sql: str) -> int:
    """Assert that a DataFrame's schema and rows match a DuckDB query; return the row count."""
    with connect_duckdb(tables_dir) as connection:
        expected = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, types, strict=True))
        assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
        rows = expected.fetchall()
    assert_rows_equal(df, rows)
    return len(rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as text."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_scanned_rows(executed_df: DataFrame) -> int:
    """Count the rows read by a DataFrame's Parquet scans. It must already have been collected."""
    total = 0
    nodes = [executed_df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName().startswith("Scan parquet"):
            total += node.metrics().apply("numOutputRows").value()
        elif node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return total


def count_spark_jobs(spark: SparkSession) -> int:
    """Count Spark jobs submitted so far: one per shuffle, cache materialization and result."""
    return spark._jsc.sc().dagScheduler().numTotalJobs()


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of a DataFrame's rows in its largest partition."""
    sizes = Counter(
        row[0] for row in collect_rows(df.selectExpr("spark_partition_id()", "*"))
    )
    return max(sizes.values()) / sizes.total()


def _normalize_value(value: object) -> object:
    if isinstance(value, dt.datetime) and value.tzinfo:
        return value.astimezone(dt.UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    exact = [repr(value) for value in row if not isinstance(value, float)]
    # Offset by pi to keep sums of cents away from rounding boundaries.
    rounded = [f"{value + math.pi:.9g}" for value in row if isinstance(value, float)]
    return exact, rounded, [value is None for value in row]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
