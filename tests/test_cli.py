"""Test the command-line interface."""

import pytest

from tests.compare import assert_matches_sql, assert_rows_equal, get_reference_sql
from tests.inputs import timestamp_at, audit_record, write_tables
from tidetable.cli import main
from tidetable.plans.catalog import JOBS
from tidetable.sources.tables import AUDIT_TRAIL

# Equivalent Spark SQL queries, keyed by job name.
STATEMENTS = {
    "product_vendor_quantities": """
        SELECT o.product, vendor, sum(quantity) AS total_quantity
        FROM sales_orders o, product_vendor v WHERE o.product = v.product GROUP BY 1, 2
    """,
    "mouse_orders_csv_export": """
        SELECT customer_name, product, quantity, rate
        FROM sales_orders WHERE product = 'Mouse' AND quantity > 3
    """,
    "customer_product_first_five": """
        SELECT row_number() OVER (
                   ORDER BY customer_name, total_quantity DESC, product NULLS LAST
               ) AS row_no, *
        FROM (
            SELECT customer_name, product, sum(quantity) AS total_quantity,
                   avg(price) AS avg_rate, min(price) AS min_rate, max(price) AS max_rate
            FROM (SELECT *, if(abs(rate) < double('inf'), rate, NULL) AS price FROM sales_orders)
            GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 3 DESC, 2 NULLS LAST LIMIT 5
        )
    """,
}


def test_every_command_prints_help(capsys):
    for command in [[], ["sql"], *([name] for name in JOBS)]:
        with pytest.raises(SystemExit, match="0"):
            main([*command, "--help"])
        assert capsys.readouterr().out.startswith("usage: tidetable")


@pytest.mark.parametrize(
    ("command", "order_ids"),
    [
        (["orders_in_date_range", "--last-day", "2019-11-30"], [1, 2]),
        (["order_net_values", "--strict", "--discounts", '{"Desk": 0.5}'], [1, 2, 3]),
    ],
)
def test_batch_job_accepts_paths_and_job_options(
    tmp_path, output, stored, command, order_ids
):
    days = {1: "11/01", 2: "11/30", 3: "12/01"}
    orders = [
        f"{order_id},Ann,Desk,2019/{day},1,2.0," for order_id, day in days.items()
    ]
    (tmp_path / "orders.csv").write_text("\n".join(["a,b,c,d,e,f,g", *orders]))
    main(
        [*command, "--table", f"sales_orders={tmp_path}/orders.csv", "--output", output]
    )
    assert_rows_equal(
        stored("result").select("order_id"), [(order_id,) for order_id in order_ids]
    )


def test_streaming_job_accepts_stream_options(tmp_path, output, stored):
    source = write_tables(tmp_path, {AUDIT_TRAIL: [audit_record(0), audit_record(50)]})
    options = ["--width-ms", "60000", "--until", "end-of-input"]
    main(["user_changes_tumbling", "--input", source, "--output", output, *options])
    assert_rows_equal(
        stored("tumbling"), [(timestamp_at(0), timestamp_at(60), "Ann", 2)]
    )


@pytest.mark.usefixtures("spark")
def test_sql_shows_current_rows_of_incrementally_updated_table(
    tmp_path, output, capsys
):
    for second in (0, 1):
        source = write_tables(
            tmp_path, {AUDIT_TRAIL: [audit_record(second, duration=400)]}
        )
        main(["customer_activity_totals", "--input", source, "--output", output])
    main(
        [
            "sql",
            "SELECT sum(total_duration) AS ms FROM t",
            "--view",
            f"t={output}/totals",
        ]
    )
    assert "|800|" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_missing_table_exits_with_clear_error(tmp_path):
    with pytest.raises(SystemExit, match="no table sales_orders"):
        main(["order_totals", "--input", str(tmp_path)])


@pytest.mark.parametrize("job", STATEMENTS)
def test_sql_on_registered_tables_matches_job_reference_sql(
    odd_tables, output, stored, job
):
    main(["sql", STATEMENTS[job], "--input", odd_tables, "--output", output])
    assert_matches_sql(stored("result"), odd_tables, get_reference_sql(job))
