"""Test reading tables from CSV files and from text files in a landing directory."""

import os

import pytest
from py4j.protocol import Py4JJavaError

from tests.compare import assert_rows_equal, max_partition_fraction, collect_rows
from tests.inputs import timestamp_at, ms
from tidetable.sources import tables
from tidetable.sources.readers import read_table, register_all


def test_csv_maps_columns_by_position_and_preserves_text(spark, tmp_path):
    (tmp_path / "sales_orders.csv").write_text(
        "ID,Customer,Product,Date,Quantity,Rate,Tags\n"
        '1,"Lee, ""Ann""",Mouse,2019/11/01,2,1.5,""\n'
        '2,"two\nlines", c:\\ ,,,,'
    )
    assert register_all(spark, str(tmp_path)) == ["sales_orders"]
    assert spark.table("sales_orders").columns == tables.SALES_ORDERS.columns
    assert_rows_equal(
        spark.table("sales_orders"),
        [
            (1, 'Lee, "Ann"', "Mouse", "2019/11/01", 2, 1.5, ""),
            (2, "two\nlines", " c:\\ ", None, None, None, None),
        ],
    )


def test_large_csv_without_multiline_fields_is_split_across_partitions(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 2_000)
    (tmp_path / "product_vendor.csv").write_text(
        "Product,Vendor\n" + 'Mouse,"A, B"\n' * 1_000
    )
    vendors = read_table(spark, str(tmp_path), tables.PRODUCT_VENDOR)
    assert_rows_equal(vendors, [("Mouse", "A, B")] * 1_000)
    assert max_partition_fraction(vendors) < 0.2


def test_csv_type_mismatch_raises_instead_of_returning_null(spark, tmp_path):
    (tmp_path / "marks.csv").write_text("a,b,c,d\nAnn,Art,good,1\n")
    scores = read_table(
        spark, {"student_scores": tmp_path / "marks.csv"}, tables.STUDENT_SCORES
    )
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        scores.collect()


def test_parquet_is_detected_in_partition_directories(spark, tmp_path):
    vendors = spark.sql("SELECT 'Mouse' AS product, 'Acme' AS vendor, 2019 AS year")
    vendors.write.partitionBy("year").parquet(str(tmp_path / "product_vendor"))
    assert_rows_equal(
        read_table(spark, str(tmp_path), tables.PRODUCT_VENDOR), [("Mouse", "Acme")]
    )


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="product_vendor"):
        read_table(spark, str(tmp_path), tables.PRODUCT_VENDOR)


def test_text_lines_are_numbered_and_use_file_mtime_as_arrival_time(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes("\ufeffhead\r\n\r\nlast\r\n".encode())
    os.utime(tmp_path / "a.csv", (0, ms(5) / 1000))
    lines = read_table(spark, {"order_file_lines": tmp_path}, tables.ORDER_FILE_LINES)
    assert collect_rows(lines.orderBy("line_id").drop("line_id")) == [
        ("a.csv", 1, timestamp_at(5), "head"),
        ("a.csv", 2, timestamp_at(5), ""),
        ("a.csv", 3, timestamp_at(5), "last"),
    ]


def test_large_text_file_is_partitioned_with_stable_line_numbers(
    spark, tmp_path, configure
):
    (tmp_path / "a.csv").write_text(
        "".join(f"line {line_no}\n" for line_no in range(1, 3_001))
    )
    source = {"order_file_lines": tmp_path}
    single_partition_rows = collect_rows(
        read_table(spark, source, tables.ORDER_FILE_LINES)
    )
    configure("spark.sql.files.maxPartitionBytes", 2_000)
    lines = read_table(spark, source, tables.ORDER_FILE_LINES)
    assert max_partition_fraction(lines) < 0.2
    assert_rows_equal(lines, single_partition_rows)
    assert lines.where("line_text = 'line ' || line_no").count() == 3_000
