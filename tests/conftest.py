"""Shared fixtures for the Spark session and input tables."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.inputs import write_tables
from tests.odd_rows import EDGE_CASE_ROWS
from tidetable.operators.skew import MIN_SLICE_ROWS_SETTING
from tidetable.session import build_session
from tidetable.sinks.batch_tables import read_output


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir}",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        # A fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def get_tables_dir_or_skip(scale_factor):
    """Return the tables directory for a scale factor, or skip if ``TEST_DATA_DIR`` is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder with the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def sample_tables():
    return get_tables_dir_or_skip("sf0.001")


@pytest.fixture(scope="session")
def larger_tables():
    return get_tables_dir_or_skip("sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def finished_checks():
    return {}


@pytest.fixture
def side_by_side(request, spark, finished_checks):
    """Provide a function that returns the result of ``check(session, job)``.

    Jobs on small tables are mostly idle, so a test's first parametrized case runs the checks for
    all its selected cases concurrently, each in a cloned session, and caches the results.
    """

    def run_in_new_session(check, job):
        session = spark.newSession()
        for name, value in spark.conf.getAll.items():
            if name.startswith("spark.tidetable.") or spark.conf.isModifiable(name):
                session.conf.set(name, value)
        return check(session, job)

    def get_result(check, job):
        if request.function not in finished_checks:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            jobs = [case.callspec.params["job"] for case in cases]
            with ThreadPoolExecutor(6) as pool:
                futures = {
                    name: pool.submit(run_in_new_session, check, name) for name in jobs
                }
            finished_checks[request.function] = futures
        return finished_checks[request.function][job].result()

    return get_result


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def stored(spark, output):
    """Provide a function that reads a table from the test's output directory."""
    return lambda name: read_output(spark, f"{output}/{name}")


@pytest.fixture
def configure(spark):
    """Provide a function that overrides a session setting for the duration of the test."""
    original_settings = {}

    def set_conf(name, value):
        original_settings.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def small_slices(configure):
    """Lower the skew threshold so a key with a few dozen rows is sliced as a hot key."""
    configure(MIN_SLICE_ROWS_SETTING, 4)


@pytest.fixture
def sixteen_tasks(configure):
    """Use 16 shuffle partitions without AQE coalescing, so tests can check data distribution."""
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
