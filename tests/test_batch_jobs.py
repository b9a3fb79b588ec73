"""Test batch job outputs, overwrite behavior and errors on inputs small enough to check by hand."""

import csv
import datetime as dt
import math
import os
from collections import Counter
from itertools import product

import pytest
from pyspark.errors import AnalysisException, PySparkException

from tests.compare import (
    assert_rows_equal,
    max_partition_fraction,
    get_physical_plan,
    collect_rows,
)
from tests.inputs import timestamp_at, write_tables
from tidetable.plans.orders import customers, deliveries, exports, pricing
from tidetable.plans.scores import reports
from tidetable.session import create_local_dataframe
from tidetable.sinks import exports as file_outputs
from tidetable.sources.tables import (
    ORDER_FILE_LINES,
    PRODUCT_VENDOR,
    SALES_ORDERS,
    STUDENT_SCORES,
)

ORDERS = [
    (1, "Ann", "Mouse", "2019/11/01", 4, 10.0, "Rush:Gift"),
    (2, "Bob", "Cable", "2019/11/02", 1, 5.0, ""),
    (3, "Bob", "Mouse", "2019/11/03", 2, 20.0, None),
    (4, "Cy", "Mouse", "soon", 1, 1.0, None),
]
NOV = {day: dt.date(2019, 11, day) for day in (1, 2, 3)}


def make_order_lines(*lines):
    return [
        (n, "a.csv", n, timestamp_at(0), line)
        for n, line in enumerate(["header", *lines], start=1)
    ]


def test_order_file_report_writes_every_output(spark, tmp_path, output, stored):
    lines = make_order_lines(
        "1,Ann,Mouse,2019/11/10,2,1.5,a:b", "2,Bob,Mouse,2019/11/11,1,7,", "cut,of"
    )
    source = write_tables(tmp_path, {ORDER_FILE_LINES: lines})
    assert_rows_equal(
        deliveries.order_file_report(spark, source, output), [("Mouse", 2, 10.0, 5.0)]
    )
    assert_rows_equal(
        stored("orders").select("order_id", "order_value"), [(1, 3.0), (2, 7.0)]
    )
    assert_rows_equal(
        stored("quarantine"), [(4, "a.csv", 4, timestamp_at(0), "cut,of", "bad_shape")]
    )
    assert_rows_equal(
        stored("customer_tags"), [("Ann", "a"), ("Ann", "b"), ("Bob", "")]
    )
    assert_rows_equal(stored("period_orders").select("order_id"), [(1,)])
    assert_rows_equal(stored("period_totals"), [(1, 2, 3.0, 2.0)])
    assert_rows_equal(stored("totals"), [(2, 3, 10.0, 1.5)])


def test_order_file_upsert_is_idempotent(spark, tmp_path, output):
    lines = make_order_lines(
        "2,Old,Cable,x,1,1,", "2,New,Cable,x,9,1,", "5,Di,Desk,x,1,1,"
    )
    source = write_tables(tmp_path, {SALES_ORDERS: ORDERS, ORDER_FILE_LINES: lines})
    merged_df = deliveries.order_file_upsert(spark, source, output)
    changed_df = merged_df.where("row_origin != 'kept'").select(
        "customer_name", "row_origin"
    )
    assert_rows_equal(changed_df, [("New", "updated"), ("Di", "inserted")])

    (version,) = file_outputs.list_versions(spark, output)
    next_source = {
        "sales_orders": f"{version}/sales_orders",
        "order_file_lines": f"{source}/order_file_lines.parquet",
    }
    rerun_df = deliveries.order_file_upsert(spark, next_source, output)
    assert_rows_equal(
        rerun_df.drop("row_origin"), collect_rows(merged_df.drop("row_origin"))
    )


@pytest.mark.parametrize("inbox", ["in", "inbox", "drop/zone"])
def test_upsert_breaks_mtime_ties_by_last_file_name_in_any_directory(
    spark, tmp_path, inbox
):
    orders_path = f"{write_tables(tmp_path, {SALES_ORDERS: []})}/sales_orders.parquet"
    (tmp_path / inbox).mkdir(parents=True)
    for name in "acdb":
        (tmp_path / inbox / f"{name}.csv").write_text(
            f"header\n1,{name},Mouse,x,1,1,\n"
        )
        os.utime(tmp_path / inbox / f"{name}.csv", (0, 1_000))
    source = {"sales_orders": orders_path, "order_file_lines": tmp_path / inbox}
    for job in (
        deliveries.order_file_upsert,
        deliveries.customer_summary_upsert_stream,
    ):
        assert_rows_equal(job(spark, source).select("customer_name"), [("d",)])


def test_partially_written_version_is_not_published(spark, output):
    first_version = file_outputs.write_version(output, {"numbers": spark.range(3)})
    failing_df = spark.range(3).selectExpr("int(assert_true(id < 2)) AS id")
    with pytest.raises(PySparkException):
        file_outputs.write_version(
            output, {"numbers": spark.range(9), "more": failing_df}
        )
    assert file_outputs.list_versions(spark, output) == [first_version]


def test_csv_export_overwrites_previous_export_with_single_file(spark, tmp_path):
    source = write_tables(tmp_path, {SALES_ORDERS: ORDERS})
    export_dir = tmp_path / "export"
    assert (
        exports.mouse_orders_csv_export(
            spark, source, export_dir, above_quantity=0
        ).count()
        == 3
    )
    exports.mouse_orders_csv_export(spark, source, export_dir)
    (file,) = export_dir.glob("[!.]*")
    assert file.read_text() == '"Ann","Mouse",4,10.0\n'


@pytest.mark.parametrize("delimiter", [",", ";", "\t", ".", "\\"])
def test_delimited_export_round_trips_special_characters(spark, output, delimiter):
    characters = ['"', delimiter, "\\", "\r", "\n", "\0", " ", "#", "\ufeff", "a"]
    texts = [
        "".join(text) for size in range(4) for text in product(characters, repeat=size)
    ]
    rows = [(text, text, number / 3) for number, text in enumerate([*texts, None])]
    rows += [(None, None, number) for number in (None, math.nan, -math.inf)]
    df = create_local_dataframe(
        spark, rows, "first string, middle string, number double"
    )
    exported_df = file_outputs.export_delimited(
        df, output, "texts", delimiter, file_count=3
    )
    assert_rows_equal(exported_df.drop("file_no"), rows)
    assert_rows_equal(exported_df.select("file_no").distinct(), [(1,), (2,), (3,)])


@pytest.mark.parametrize(
    "text", ["plain", '\n"a";\r\n\n' * 1500], ids=["plain", "line_breaks"]
)
def test_large_export_file_is_written_and_read_in_parallel(
    spark, tmp_path, configure, text
):
    configure("spark.tidetable.exportPartBytes", 5000)
    configure("spark.sql.files.maxPartitionBytes", 5000)
    rows = [
        (number, f"order {number}" if number % 700 else text) for number in range(2000)
    ]
    df = create_local_dataframe(spark, rows, "number int, text string")
    export_dir = tmp_path / "an export"
    file_outputs.export_delimited(df.limit(1), export_dir, "texts", ";", file_count=2)

    exported_df = file_outputs.export_delimited(
        df, export_dir, "texts", ";", file_count=2
    )
    assert_rows_equal(exported_df.drop("file_no"), rows)
    assert max_partition_fraction(exported_df) < 0.45
    assert "hashpartitioning(task" not in get_physical_plan(exported_df)
    assert {file.name for file in export_dir.glob("[!.]*")} == {
        "texts.csv",
        "texts-2.csv",
    }
    csv_rows = []
    for file_no, name in enumerate(["texts.csv", "texts-2.csv"], start=1):
        with (export_dir / name).open(newline="") as file:
            csv_rows += [
                (int(n), value, file_no) for n, value in csv.reader(file, delimiter=";")
            ]
    assert_rows_equal(exported_df, csv_rows)


def test_export_with_multiline_field_is_scanned_once(spark, tmp_path):
    orders = [*ORDERS, (5, "Di\nEve", "Desk", "2019/11/04", 1, 1.0, None)]
    exported_df = exports.orders_semicolon_export(
        spark, write_tables(tmp_path, {SALES_ORDERS: orders})
    )
    assert get_physical_plan(exported_df).count(") Scan text") == 1
    assert_rows_equal(exported_df.drop("file_no"), orders)


@pytest.mark.usefixtures("small_slices")
def test_lines_in_multiline_field_are_not_parsed_as_records(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 500)
    # Synthetic values that resemble complete export records.
    fake_records = [
        ";;;;;;",
        "1;;;;4;10.0;",
        '1;";";";4;10.0;"',
        '1;"Ann";"Mouse";"x";4;10.0;',
    ]
    texts = [
        None,
        "",
        ";",
        '"',
        "\n",
        "Ann",
        *(f"\n{line}\n{line}\n" for line in fake_records),
    ]
    orders = [
        (1, name, None, "", 4, 10.0, tags) for name, tags in product(texts, repeat=2)
    ]
    orders = [*orders, (None,) * 7] * 2
    exported_df = exports.orders_semicolon_export(
        spark, write_tables(tmp_path, {SALES_ORDERS: orders})
    )
    assert_rows_equal(exported_df.drop("file_no"), orders)


def test_export_of_empty_table_writes_empty_files(spark, tmp_path):
    source = write_tables(tmp_path, {SALES_ORDERS: []})
    export_dir = tmp_path / "export"
    assert_rows_equal(exports.orders_semicolon_export(spark, source, export_dir), [])
    assert [file.read_text() for file in export_dir.glob("*.csv")] == [""] * 4


def test_reexport_with_fewer_files_leaves_no_stale_rows(spark, tmp_path):
    export_dir = tmp_path / "export"
    first_source = write_tables(tmp_path, {SALES_ORDERS: ORDERS * 9})
    assert_rows_equal(
        exports.orders_semicolon_export(spark, first_source, export_dir).drop(
            "file_no"
        ),
        ORDERS * 9,
    )
    (export_dir / "notes.csv").write_text("not part of the export")

    second_source = write_tables(tmp_path / "second", {SALES_ORDERS: ORDERS[2:3]})
    assert_rows_equal(
        exports.orders_delimited_export(spark, second_source, export_dir),
        [(*ORDERS[2], 1)],
    )
    assert {
        file.name: text
        for file in export_dir.glob("*.csv")
        if (text := file.read_text())
    } == {
        "orders.csv": '3,"Bob","Mouse","2019/11/03",2,20.0,\n',
        "notes.csv": "not part of the export",
    }


def test_text_export_preserves_leading_byte_order_mark(spark, tmp_path):
    source = write_tables(tmp_path, {PRODUCT_VENDOR: [("\ufeffa", "x"), ("a", "x")]})
    assert_rows_equal(
        exports.product_list_text_export(spark, source), [("\ufeffa", 2), ("a", 2)]
    )


def test_text_export_fails_if_output_exists(spark, tmp_path, output):
    source = write_tables(
        tmp_path, {PRODUCT_VENDOR: [("a\nb", "x"), ("", "x"), (None, "x")]}
    )
    assert_rows_equal(
        exports.product_list_text_export(spark, source, output), [("a b", 2), ("", 2)]
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        exports.product_list_text_export(spark, source, output)


def test_backfill_overwrites_only_requested_days(spark, tmp_path, output, stored):
    exports.daily_product_totals(
        spark, write_tables(tmp_path, {SALES_ORDERS: ORDERS}), output
    )
    assert_rows_equal(stored("quarantine/version-000001/undated_orders"), ORDERS[3:])

    corrected_orders = [
        (1, "Ann", "Desk", day, 1, 9.0, "") for day in ("2019/11/01", "2019/11/02")
    ]
    source = write_tables(tmp_path / "corrected", {SALES_ORDERS: corrected_orders})
    totals_df = exports.daily_product_totals(
        spark, source, output, first_day=NOV[2], last_day=NOV[3]
    )
    assert_rows_equal(
        totals_df, [(NOV[1], "Mouse", 1, 4, 40.0), (NOV[2], "Desk", 1, 1, 9.0)]
    )
    assert_rows_equal(
        stored("daily_totals").select("order_day"), [(NOV[1],), (NOV[2],)]
    )


def test_applies_in_memory_discounts_and_strict_mode_reports_missing_product(
    spark, tmp_path, output
):
    source = write_tables(tmp_path, {SALES_ORDERS: ORDERS[:2]})
    net_values_df = pricing.order_net_values(
        spark, source, output, discounts={"Cable": 0.5}
    )
    assert_rows_equal(net_values_df, [(1, "Mouse", 0.0, 40.0), (2, "Cable", 0.5, 2.5)])
    with pytest.raises(
        PySparkException, match="no discount is listed for product Cable"
    ):
        pricing.order_net_values(spark, source, strict=True).collect()


def test_customer_product_report_writes_tables_and_registers_view(
    spark, tmp_path, output, stored
):
    customers.customer_product_report(
        spark, write_tables(tmp_path, {SALES_ORDERS: ORDERS}), output
    )
    for table, second_product in {
        "first_orders": "Cable",
        "first_summaries": "Mouse",
    }.items():
        assert_rows_equal(
            stored(table).where("row_no = 2").select("product"), [(second_product,)]
        )
    assert_rows_equal(
        spark.sql("SELECT sum(total_price) FROM enhanced_sales"), [(86.0,)]
    )


@pytest.mark.parametrize(("copies", "shown"), [(1, 4), (2, 5)])
def test_preview_shows_up_to_five_stored_orders(spark, tmp_path, copies, shown):
    source = write_tables(tmp_path, {SALES_ORDERS: ORDERS * copies})
    preview = Counter(collect_rows(customers.order_preview(spark, source)))
    assert preview.total() == shown
    assert preview <= Counter((*order[1:3], *order[4:6]) for order in ORDERS * copies)


def test_score_reports_write_output_tables(spark, tmp_path, output, stored):
    scores = [
        ("Bob", "Physics", 1.0, 2.0),
        ("Ann", "Physics", 0.5, 2.5),
        ("Bob", "Art", 0.5, 0.5),
    ]
    source = write_tables(tmp_path, {STUDENT_SCORES: scores})
    top_scores_df = reports.student_score_report(spark, source, output)
    assert_rows_equal(top_scores_df, [("Physics", "Ann", 3.0), ("Art", "Bob", 1.0)])
    assert_rows_equal(
        stored("totals"), [(*score, score[2] + score[3]) for score in scores]
    )
    assert_rows_equal(stored("subject_totals"), [("Bob", 3.0), ("Ann", 3.0)])
    assert_rows_equal(stored("student_averages"), [("Bob", 2, 2.0), ("Ann", 1, 3.0)])
    reports.subject_score_summary(spark, source, output)
    assert_rows_equal(stored("transcript"), [("Physics", 3.0), ("Art", 1.0)])
