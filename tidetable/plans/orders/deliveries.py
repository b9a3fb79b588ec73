"""Batch and streaming jobs for delivered CSV order files containing new orders and corrections."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    lit,
    when,
    zeroifnull,
)

from tidetable.operators.joins import join_lookup
from tidetable.operators.ordered import KeyedOrder
from tidetable.operators.ranking import first_per_group
from tidetable.plans.orders.columns import (
    PERIOD_START_DATE,
    PERIOD_END_DATE,
    PRODUCT_DISCOUNTS,
    discount,
    is_order_date_between,
    order_value,
)
from tidetable.plans.orders.pricing import compute_overall_totals
from tidetable.plans.orders.tags import explode_customer_tags
from tidetable.plans.orders.vendors import get_distinct_product_vendors
from tidetable.session import cached, materialize, run_concurrently, new_temp_path
from tidetable.sinks.exports import write_tables, write_version
from tidetable.sources.readers import read_table_with_source_file, read_table
from tidetable.sources.records import REJECT_REASON
from tidetable.sources.tables import PRODUCT_VENDOR, SALES_ORDERS, SOURCE_FILE, Source
from tidetable.streaming.feeds import ORDER_FILES
from tidetable.streaming.job import StreamJob
from tidetable.streaming.options import StreamOptions
from tidetable.streaming.state import add_totals

_DELIVERY_ORDER = ("delivered_at", SOURCE_FILE, "line_id")
_ORDER_STATE_SCHEMA = (
    f"order_id bigint, delivered_at timestamp, {SOURCE_FILE} string, line_id bigint, "
    "customer_name string, value double"
)
_ENRICHED_ORDER_SCHEMA = (
    "line_id bigint, vendor string, order_id bigint, customer_name string, product string, "
    "net_value double"
)
_CUSTOMER_SUMMARY_SCHEMA = "customer_name string, order_count bigint, decimal_value decimal(38, 8), other_value double"


def compute_product_totals(orders: DataFrame) -> DataFrame:
    """Compute the order count, total value and average value per product."""
    return orders.groupBy("product").agg(
        count("*").alias("order_count"),
        F.sum(order_value()).alias("total_value"),
        avg(order_value()).alias("avg_value"),
    )


def get_latest_versions(lines: DataFrame) -> DataFrame:
    """Return each order's latest delivered line; break ties by highest file name, then line ID."""
    return first_per_group(
        lines, ["order_id"], [desc(name) for name in _DELIVERY_ORDER]
    )


def order_file_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    first_day: dt.date = PERIOD_START_DATE,
    last_day: dt.date = PERIOD_END_DATE,
) -> DataFrame:
    """Load the order files and report the order count, total and average value per product.

    Raw lines are parsed into ``orders`` (with order values) and ``quarantine``. The other outputs
    are derived from the typed table: ``products`` (returned), ``customer_tags``, ``totals``,
    and ``period_orders`` and ``period_totals`` for the date range ``first_day`` to ``last_day``.
    """
    output = output or new_temp_path(spark, "order_file_report")
    lines, rejected = ORDER_FILES.read(spark, source)
    with_value = lines.select(*SALES_ORDERS.columns, order_value().alias("order_value"))
    orders = write_tables(output, {"orders": with_value, "quarantine": rejected})[
        "orders"
    ]
    period_orders = orders.where(is_order_date_between(first_day, last_day))
    reports = {
        "products": compute_product_totals(orders),
        "customer_tags": explode_customer_tags(orders),
        "totals": compute_overall_totals(orders),
        "period_orders": period_orders,
        "period_totals": compute_overall_totals(period_orders),
    }
    return write_tables(output, reports)["products"]


def order_file_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Load new order files into the typed table ``orders``, quarantining invalid lines.

    The job tracks which files it has processed, so reruns are idempotent. The
    result has one row per loaded or quarantined line.
    """
    job = StreamJob("order_file_load", spark, source, output, options)
    is_valid = col(REJECT_REASON).isNull().alias("is_valid")
    return ORDER_FILES.ingest(job, "orders").select(
        "line_id", is_valid, *SALES_ORDERS.columns
    )


def order_file_upsert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert the order files into the stored orders, applying each order's latest version.

    ``row_origin`` labels each row as ``kept``, ``updated`` or ``inserted``. Each run writes a new
    numbered version with ``sales_orders`` and ``quarantine``, which can be the next run's input;
    the source table is not modified.
    """
    output = output or new_temp_path(spark, "order_file_upsert")
    existing = read_table(spark, source, SALES_ORDERS)
    with ORDER_FILES.parsed_once(
        read_table_with_source_file(spark, source, ORDER_FILES.table)
    ) as (lines, rejected):
        incoming = materialize(get_latest_versions(lines).select(SALES_ORDERS.columns))
        join_keys = ["order_id"]
        updates = incoming.selectExpr(*join_keys, "'updated' AS row_origin")
        # The second use of this join reads only the IDs of the existing orders.
        flagged = join_lookup(existing, updates, join_keys, "left")
        unchanged = flagged.where("row_origin IS NULL").fillna({"row_origin": "kept"})
        matched_keys = flagged.select(*join_keys, "row_origin").dropna().distinct()
        merged = unchanged.union(
            incoming.join(matched_keys, join_keys, "left").fillna(
                {"row_origin": "inserted"}
            )
        )
        version_path = write_version(
            output, {SALES_ORDERS.name: merged, "quarantine": rejected}
        )
    return spark.read.schema(merged.schema).parquet(
        f"{version_path}/{SALES_ORDERS.name}"
    )


def order_corrections(spark: SparkSession, source: Source) -> DataFrame:
    """List the delivered lines that correct a stored order or an earlier line, with the changes.

    This is the audit trail for the upsert, which keeps only an order's latest version. Lines
    identical to the previous version are excluded, and ``corrected_line_id`` is null when the
    previous version is the stored one. If several stored rows share an order ID, fields on which
    they conflict count as changed, and ``value_change`` is relative to their combined value.
    """
    fields = SALES_ORDERS.columns[1:]
    existing = (
        read_table(spark, source, SALES_ORDERS)
        .dropna(subset="order_id")
        .groupBy("order_id")
        .agg(
            *map(_common_value_or_null, fields),
            zeroifnull(F.sum(order_value())).alias("value"),
        )
    )
    lines = ORDER_FILES.read(spark, source)[0].withColumn("value", order_value())
    versions = lines.withColumn("is_line", lit(True)).unionByName(
        existing.withColumn("is_line", lit(False)), allowMissingColumns=True
    )
    lag_columns = {f"corrected_{name}": name for name in (*fields, "line_id", "value")}
    changed_fields = (
        when(~col(name).eqNullSafe(col(f"corrected_{name}")), name) for name in fields
    )
    return (
        KeyedOrder(
            versions.where("is_line"), ["order_id"], ["is_line", *_DELIVERY_ORDER]
        )
        .previous(versions, **lag_columns)
        .where("corrected_value IS NOT NULL")
        .select(
            "order_id",
            "line_id",
            "delivered_at",
            "corrected_line_id",
            concat_ws(",", *changed_fields).alias("changed_fields"),
            (col("value") - col("corrected_value")).alias("value_change"),
        )
        .where("changed_fields != ''")
    )


def customer_summary_upsert_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Incrementally update each customer's order count and value from the order file stream.

    The job keeps the current version of every order in state. A correction retracts the previous
    version from its customer's totals and adds the new one, so only affected customers are
    rewritten in ``customer_summary``. Customers with no remaining orders are deleted.
    """
    job = StreamJob("customer_summary_upsert_stream", spark, source, output, options)
    order_state = job.keyed_table("state/orders", _ORDER_STATE_SCHEMA, ["order_id"])
    summary = job.keyed_table(
        "customer_summary", _CUSTOMER_SUMMARY_SCHEMA, ["customer_name"]
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = batch_df.withColumn("value", order_value()).select(
            order_state.schema.names
        )
        with (
            cached(order_state.lookup(lines.select("order_id"), batch_id)) as previous,
            cached(get_latest_versions(lines.unionByName(previous))) as latest,
        ):
            deltas = latest.select(_signed_delta_columns(+1)).unionByName(
                previous.select(_signed_delta_columns(-1))
            )
            has_no_orders = col("order_count") == 0
            run_concurrently(
                spark,
                lambda: order_state.upsert(latest, batch_id),
                lambda: add_totals(summary, deltas, batch_id, remove_if=has_no_orders),
            )

    ORDER_FILES.each_batch(
        job, upsert_batch, ["order_id", "customer_name", "quantity", "rate"]
    )
    job.run()
    total = col("decimal_value").cast("double") + col("other_value")
    return summary.read().select(
        "customer_name", "order_count", total.alias("total_value")
    )


def order_stream_enrichment(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    options: StreamOptions | None = None,
    *,
    discounts: Mapping[str, float] = PRODUCT_DISCOUNTS,
) -> DataFrame:
    """Enrich streaming orders with their vendors and net value after discount.

    ``enriched_orders`` gets one row per valid line and product vendor, with a null vendor if none
    matches. The vendor lookup is read once per run, and previously written rows are not updated.
    """
    job = StreamJob("order_stream_enrichment", spark, source, output, options)
    vendors = materialize(
        get_distinct_product_vendors(read_table(spark, source, PRODUCT_VENDOR))
    )
    enriched = job.append_table("enriched_orders", _ENRICHED_ORDER_SCHEMA)

    def enrich_batch(batch_df: DataFrame, batch_id: int) -> None:
        with_net_value = batch_df.withColumn(
            "net_value", order_value() * (1 - discount(discounts))
        )
        enriched.append(
            join_lookup(with_net_value, vendors, ["product"], "left"), batch_id
        )

    fields = ["order_id", "customer_name", "product", "quantity", "rate"]
    ORDER_FILES.each_batch(job, enrich_batch, fields)
    job.run()
    return enriched.read()


def _common_value_or_null(name: str) -> Column:
    """Aggregate a column to the value shared by all rows in the group, or null if they differ."""
    all_equal = (F.min(name) == F.max(name)) & (count(name) == count("*"))
    return when(all_equal, F.min(name)).alias(name)


def _signed_delta_columns(sign: int) -> list[Column]:
    """Build the delta columns that add (+1) or retract (-1) an order in the customer totals.

    Summing doubles would accumulate floating-point error with every retraction, so the value is
    stored as a decimal, with a double only for the remainder the decimal cannot represent.
    """
    value = col("value")
    decimal_value = coalesce(value.try_cast("decimal(27, 8)"), lit(0))
    return [
        col("customer_name"),
        lit(sign).alias("order_count"),
        (sign * decimal_value).alias("decimal_value"),
        (sign * (value - decimal_value.cast("double"))).alias("other_value"),
    ]
