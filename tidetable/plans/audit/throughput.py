"""Total and per-branch throughput counts for the audit folder, and record routing by entity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    desc,
    format_string,
    lit,
    split,
    unix_millis,
    when,
)

from tidetable.functions.times import SECOND_MS, window_start
from tidetable.operators.ranking import first_per_group
from tidetable.plans.audit.columns import is_customer_record
from tidetable.session import run_concurrently
from tidetable.sources.tables import AUDIT_FIELDS, Source
from tidetable.streaming.feeds import AUDIT_FOLDER
from tidetable.streaming.job import StreamJob
from tidetable.streaming.options import StreamOptions
from tidetable.streaming.windows import ArrivalWindows, WindowedStream, count

COUNT_SECONDS = 5
COUNT_WINDOWS = ArrivalWindows(COUNT_SECONDS * SECOND_MS)

# Labels identify the branches in throughput counts; tags identify them in the merged stream.
CUSTOMER_LABEL = f"Customer Records in Trail : Last {COUNT_SECONDS} secs"
SALES_REP_LABEL = f"Sales Rep Records in Trail : Last {COUNT_SECONDS} secs"
CUSTOMER_TAG = "Stream-1"
SALES_REP_TAG = "Stream-2"


def branch_counts(job: StreamJob) -> WindowedStream:
    """Count customer and non-customer audit folder records per arrival-time window."""
    label = when(is_customer_record(), CUSTOMER_LABEL).otherwise(SALES_REP_LABEL)
    return WindowedStream(
        job,
        AUDIT_FOLDER,
        COUNT_WINDOWS,
        ["branch_label"],
        {"record_count": count()},
        derived={"branch_label": label},
    )


def split_by_entity(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return full customer records, and all others projected to line ID, user and a count of 1."""
    non_customers = records.where(~is_customer_record())
    return (
        records.where(is_customer_record()),
        non_customers.select("line_id", "user_name", lit(1).alias("record_count")),
    )


def union_branches(customers: DataFrame, sales_reps: DataFrame) -> DataFrame:
    """Union both branches under a common schema, tagging each row with its source stream."""

    def tag_branch(branch_df: DataFrame, tag: str) -> DataFrame:
        source_col = lit(tag).alias("source_stream")
        return branch_df.select(
            "line_id", source_col, "user_name", lit(1).alias("record_count")
        )

    return tag_branch(customers, CUSTOMER_TAG).unionByName(
        tag_branch(sales_reps, SALES_REP_TAG)
    )


def audit_counts_to_files(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Count audit folder records per five-second window and write the counts as text.

    Each closed window appends a ``(FIRST_ARRIVAL_MS,COUNT)`` line to the ``summary`` folder, and
    a late record appends another with the updated count. The result is parsed from each window's
    last line.
    """
    job = StreamJob("audit_counts_to_files", spark, source, output, options)
    summary_table = job.append_table("summary", "value string", file_format="text")

    def write_lines(totals: DataFrame, batch_id: int) -> None:
        line = format_string("(%s,%s)", "first_ms", "record_count")
        summary_table.append(totals.select(line.alias("value")), batch_id)

    aggregations = {
        "first_ms": (F.min, unix_millis("arrived_at")),
        "record_count": count(),
    }
    windowed_stream = WindowedStream(job, AUDIT_FOLDER, COUNT_WINDOWS, [], aggregations)
    windowed_stream.run("counts", on_totals=write_lines)
    parsed_fields = split(btrim("value", lit("()")), ",").cast("array<bigint>")
    lines = summary_table.read().select(
        window_start(parsed_fields[0], COUNT_WINDOWS.width_ms).alias("window_start"),
        parsed_fields[1].alias("record_count"),
        col("value").alias("summary_line"),
    )
    if not windowed_stream.has_stragglers:
        return lines
    return first_per_group(lines, ["window_start"], [desc("record_count")])


def audit_branch_counts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Monitor the customer and sales rep branches with labelled five-second counts.

    A window's counts are appended to ``branch_counts`` once it closes.
    """
    job = StreamJob("audit_branch_counts", spark, source, output, options)
    return branch_counts(job).run("branch_counts").drop("window_end")


def audit_split_and_merge(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Split audit records by entity into two streams with different schemas, then union them.

    Writes the branches to ``customers`` and ``sales_reps``, their counts to ``branch_counts``,
    and their union to ``merged``, which is returned.
    """
    job = StreamJob("audit_split_and_merge", spark, source, output, options)
    customers_table = job.append_table(
        "customers", f"line_id bigint, arrived_at timestamp, {AUDIT_FIELDS}"
    )
    sales_reps_table = job.append_table(
        "sales_reps", "line_id bigint, user_name string, record_count int"
    )
    merged_table = job.append_table(
        "merged",
        "line_id bigint, source_stream string, user_name string, record_count int",
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        customers, sales_reps = split_by_entity(batch_df)
        run_concurrently(
            spark,
            lambda: customers_table.append(customers, batch_id),
            lambda: sales_reps_table.append(sales_reps, batch_id),
            lambda: merged_table.append(
                union_branches(customers, sales_reps), batch_id
            ),
        )

    branch_counts(job).run("branch_counts", on_records=route_batch)
    return merged_table.read()
