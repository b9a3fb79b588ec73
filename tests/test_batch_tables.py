"""Test that tables written by micro-batches stay correct when batches fail or are replayed."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tests.compare import assert_rows_equal, get_physical_plan, count_scanned_rows
from tidetable.session import create_local_dataframe
from tidetable.sinks.batch_tables import (
    AppendTable,
    KeyedTable,
    SnapshotTable,
    read_output,
)

SCHEMA = "day int, name string, amount int"


@pytest.fixture
def frame(spark):
    return lambda *rows: create_local_dataframe(spark, rows, SCHEMA)


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path), StructType.fromDDL(SCHEMA), ["day", "name"], ["day"]
    )


def test_append_is_atomic_and_idempotent(spark, tmp_path, frame):
    table = AppendTable(spark, str(tmp_path), StructType.fromDDL(SCHEMA))
    failing_df = spark.range(8).selectExpr(
        "1 AS day", "'' AS name", "int(assert_true(id < 7)) amount"
    )
    with pytest.raises(PySparkException):
        table.append(failing_df, 0)
    assert_rows_equal(table.read(), [])

    for batch_id in (0, 0, 1):
        table.append(frame((1, "a", batch_id)), batch_id)
    assert_rows_equal(table.read(), [(1, "a", 0), (1, "a", 1)])


def test_replayed_batch_reads_same_previous_snapshot(spark, tmp_path, frame):
    table = SnapshotTable(spark, str(tmp_path), StructType.fromDDL(SCHEMA))
    assert_rows_equal(table.read(), [])
    for batch_id in (0, 2, 9, 10, 10):
        table.replace(frame((1, "a", batch_id)), batch_id)
    assert_rows_equal(table.read(before=10), [(1, "a", 9)])
    assert_rows_equal(table.read(), [(1, "a", 10)])
    assert len(list(tmp_path.iterdir())) == 2


def test_keyed_table_matches_reference_dict_across_upserts(
    spark, tmp_path, frame, keyed
):
    rng, expected = random.Random(11), {}
    keys = [(day, name) for day in (1, 2, None) for name in ("a", "", None)]
    for batch_id in [*range(10), 15, 17, 40, 63, 64, 66, 73, 600, 601, 610]:
        previous_rows = [(*key, amount) for key, amount in expected.items() if amount]
        changes = {key: rng.randrange(3) for key in rng.sample(keys, 4)}
        changes_df = frame(*((*key, amount) for key, amount in changes.items()))
        keyed.upsert(changes_df, batch_id, remove_if=col("amount") == 0)
        expected |= changes
        assert_rows_equal(keyed.read(before=batch_id), previous_rows)

    current_rows = [(*key, amount) for key, amount in expected.items() if amount]
    assert_rows_equal(read_output(spark, str(tmp_path)), current_rows)
    assert len(list(tmp_path.glob("batches=*"))) <= 5


def test_reopened_table_preserves_directories_from_earlier_run(
    spark, tmp_path, frame, keyed
):
    for batch_id in (0, 1):
        keyed.upsert(frame((1, "a", batch_id)), batch_id)
    earlier_paths = set(tmp_path.iterdir())
    reopened_table = KeyedTable.open(spark, str(tmp_path))
    for batch_id in (8, 9, 16, 64):
        reopened_table.upsert(frame((1, "b", batch_id)), batch_id)
    assert earlier_paths <= set(tmp_path.iterdir())
    assert_rows_equal(reopened_table.read(), [(1, "a", 1), (1, "b", 64)])


def test_lookup_prunes_partitions(frame, keyed):
    keyed.upsert(frame((1, "a", 1), (1, "b", 1), (2, "a", 1), (None, "a", 1)), 0)
    keyed.upsert(frame((1, "a", 2)), 1)
    matched_df = keyed.lookup(
        frame((1, "a", 0), (None, "a", 0)).drop("amount"), batch_id=2
    )
    assert "PartitionFilters" in get_physical_plan(matched_df)
    assert_rows_equal(matched_df, [(1, "a", 2), (None, "a", 1)])


def test_point_lookup_scans_small_fraction_of_table(spark, frame, keyed):
    ids_df = spark.range(300_000, numPartitions=4)
    keyed.upsert(ids_df.selectExpr("1 AS day", "string(id) AS name", "1 AS amount"), 0)
    for batch_id in (1, 8):
        keyed.upsert(frame((1, "other", 0)), batch_id)
        matched_df = keyed.lookup(frame((1, "123456", 0)).drop("amount"), batch_id + 1)
        assert matched_df.collect() == [(1, "123456", 1)]
        assert 0 < count_scanned_rows(matched_df) <= 10_000
