"""Join two feeds on a key and a tumbling arrival-time window.

Spark's stream-stream join sends all rows of a key to one task and evicts a row once the watermark
passes it. This module instead stores both sides in a state table by window. Each micro-batch is
joined with itself and with the stored rows of the same windows, regardless of their age.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct, timestamp_millis, unix_millis

from tidetable.functions.numbers import floor_to
from tidetable.functions.times import utc_day
from tidetable.operators.joins import join_salted
from tidetable.session import meanwhile
from tidetable.sinks.batch_tables import AppendTable
from tidetable.streaming.feeds import Feed
from tidetable.streaming.job import StreamJob


def window_join(
    job: StreamJob, name: str, left: Feed, right: Feed, key: str, width_ms: int
) -> AppendTable:
    """Append each matching pair to the output ``name`` as soon as both records have arrived.

    Each output row contains both record IDs (the first column of each table), the string join
    column ``key`` and ``window_start``.
    """
    left_id = left.table.columns[0]
    right_id = right.table.columns[0]
    join_keys = [key, "window_start"]
    join_key_schema = f"{key} string, window_start timestamp"
    output = job.append_table(
        name, f"{left_id} bigint, {right_id} bigint, {join_key_schema}"
    )
    state = job.keyed_table(
        f"state/{name}",
        f"is_left boolean, id bigint, {join_key_schema}, day date",
        keys=["is_left", "id", "window_start", "day"],
        partition_by=["day"],
        lookup_by=["window_start"],
    )

    def assign_windows(records: DataFrame, id_column: str, is_left: bool) -> DataFrame:
        start_ms = floor_to(unix_millis("arrived_at"), width_ms)
        columns = [
            lit(is_left),
            id_column,
            key,
            timestamp_millis(start_ms),
            utc_day(start_ms),
        ]
        return records.select(columns).toDF("is_left", "id", *join_keys, "day")

    def join_with_state(new_rows: DataFrame, batch_id: int) -> None:
        with (
            state.stored_for(new_rows, batch_id) as stored,
            meanwhile(job.spark, lambda: state.upsert(new_rows, batch_id)),
        ):
            df = new_rows.selectExpr("*", "true AS is_new").union(
                stored.selectExpr("*", "false")
            )
            joined = join_salted(
                df.where("is_left").selectExpr(
                    *join_keys, f"id AS {left_id}", "is_new AS new_left"
                ),
                df.where("NOT is_left").selectExpr(
                    *join_keys, f"id AS {right_id}", "is_new"
                ),
                join_keys,
            )
            output.append(joined.where("new_left OR is_new"), batch_id)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        sides = [
            batch.dropna(subset=side).select(f"{side}.*") for side in ("left", "right")
        ]
        with (
            left.sort_out(job, sides[0], batch_id, [key]) as left_df,
            right.sort_out(job, sides[1], batch_id, [key]) as right_df,
        ):
            new_rows = assign_windows(left_df, left_id, True).union(
                assign_windows(right_df, right_id, False)
            )
            join_with_state(new_rows, batch_id)

    left_raw = left.raw(job).select(struct("*").alias("left"))
    right_raw = right.raw(job).select(struct("*").alias("right"))
    job.each_batch(
        name, left_raw.unionByName(right_raw, allowMissingColumns=True), process_batch
    )
    return output
