"""Time-windowed aggregations that emit results as windows close, without dropping late data.

Spark's watermark and state store close the windows. Spark drops late records (stragglers) whose
window has closed, so the same query also passes its input through unchanged. Before a micro-batch
commits, its late records are stored in full and aggregated into an additional row per window.
All aggregates are sums, minima or maxima, so merging a window's rows gives its exact result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    struct,
    timestamp_millis,
    unix_millis,
)

from tidetable.operators.joins import join_null_safe
from tidetable.operators.ordered import AggregateSpec
from tidetable.session import cached, meanwhile
from tidetable.sources.tables import Table
from tidetable.streaming.feeds import Feed
from tidetable.streaming.job import END_OF_TIME, BatchHandler, StreamJob

Transform = Callable[[DataFrame], DataFrame]

_QUERY, _CLOSED = "windows", "_closed"


def count() -> AggregateSpec:
    """Return the aggregate spec for a record count."""
    return F.sum, lit(1)


def apply_watermark(
    df: DataFrame, ticks_df: DataFrame, delay_ms: int, keep: Column
) -> DataFrame:
    """Set a watermark on the only column of ``ticks_df``, advanced by both records and ticks.

    Only records matching the ``keep`` predicate are returned.
    """
    (time_col,) = ticks_df.columns
    union_df = df.withColumn("_keep", keep).unionByName(
        ticks_df, allowMissingColumns=True
    )
    # Reference the time column so the optimizer cannot push the filter below the watermark.
    predicate = f"_keep OR {time_col} > {END_OF_TIME}"
    return (
        union_df.withWatermark(time_col, f"{delay_ms} milliseconds")
        .where(predicate)
        .drop("_keep")
    )


def aggregate_by_window(
    df: DataFrame,
    window: Column,
    keys: Sequence[str],
    agg_specs: Mapping[str, AggregateSpec],
) -> DataFrame:
    """Aggregate by time window and keys, with the window start and end as the first columns."""
    agg_exprs = [
        agg_func(value).alias(name) for name, (agg_func, value) in agg_specs.items()
    ]
    bounds = ["window.start AS window_start", "window.end AS window_end"]
    aggregated_df = df.select("*", window).groupBy("window", *keys).agg(*agg_exprs)
    return aggregated_df.selectExpr(*bounds, *keys, *agg_specs)


@dataclass(frozen=True)
class ArrivalWindows:
    """Epoch-aligned arrival-time windows: tumbling by default, or sliding by ``slide_ms``."""

    width_ms: int
    slide_ms: int | None = None

    def window(self, time_col: str = "arrived_at") -> Column:
        """Return the window expression to group records by."""
        durations_ms = (self.width_ms, self.slide_ms or self.width_ms)
        return F.window(
            time_col, *(f"{duration} milliseconds" for duration in durations_ms)
        )

    def clocked(
        self, job: StreamJob, records_df: DataFrame, raw_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the records, watermarked to close the windows, and the unchanged raw input."""
        return (
            apply_watermark(
                records_df, job.ticks(), job.options.clock_tolerance_ms, lit(True)
            ),
            raw_df,
        )

    def may_straggle(self, watermark_ms: int) -> Column:
        """Return a predicate for potentially late records, based only on ``arrived_at``."""
        slide_ms = self.slide_ms or self.width_ms
        last_closed_end = watermark_ms - (watermark_ms - self.width_ms) % slide_ms
        return unix_millis("arrived_at") < last_closed_end

    def stragglers(self, records_df: DataFrame, watermark_ms: int) -> DataFrame:
        """Return a batch's late records: those in a window ending at or before the watermark."""
        return records_df.where(self.may_straggle(watermark_ms))


class WindowedStream:
    """Aggregation of a feed or typed topic by window and keys, limited to one per job.

    ``only`` filters the records, and ``derived`` defines computed key columns. If ``view`` is set,
    the records entering the windows are also exposed as a temp view with that name and columns.
    """

    def __init__(
        self,
        job: StreamJob,
        source: Feed | Table,
        windows: ArrivalWindows,
        keys: Sequence[str],
        agg_specs: Mapping[str, AggregateSpec],
        only: Column | None = None,
        derived: Mapping[str, Column] | None = None,
        view: tuple[str, Sequence[str]] | None = None,
    ):
        self._job, self._windows = job, windows
        self._only = lit(True) if only is None else only
        self._derived = dict(derived or {})
        self._keys, self._folds = list(keys), agg_specs
        self._feed = source if isinstance(source, Feed) else None
        raw_df = self._feed.raw(job) if self._feed else job.read(source)
        records_df = self._feed.stream(job) if self._feed else raw_df
        self._stragglers = job.append_table("stragglers", records_df.schema)
        watermarked_df, self._raw = windows.clocked(
            job, records_df.where(self._only), raw_df
        )
        if view:
            watermarked_df.select(*view[1]).createOrReplaceTempView(view[0])
            watermarked_df = job.spark.table(view[0])
        self._closed = self._aggregate(watermarked_df)

    @property
    def has_stragglers(self) -> bool:
        """Whether late records may have produced multiple rows for the same window and keys."""
        return bool(self._stragglers.batch_ids())

    def closed_until_ms(self, batch_id: int) -> int:
        """Return the watermark up to which windows are closed after the given micro-batch."""
        return self._job.watermark_ms(_QUERY, batch_id)

    def each_batch(
        self, on_windows: BatchHandler, on_records: BatchHandler | None = None
    ) -> None:
        """Register handlers for windows closed by the watermark and, optionally, all records."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            watermark_ms = self.closed_until_ms(batch_id - 1)
            is_closed = isnotnull(_CLOSED)
            may_be_late = self._windows.may_straggle(watermark_ms)
            if not (self._feed or on_records):
                batch_df = batch_df.where(is_closed | may_be_late)
            with cached(batch_df), ExitStack() as stack:
                flag_exprs = map(F.max, (is_closed, ~is_closed, may_be_late))
                has_closed, has_input, may_have_late_data = batch_df.agg(
                    *flag_exprs
                ).first()
                # Write the first batch even if it is empty, so that all outputs are readable.
                should_process_input = has_input or batch_id == 0
                windows_df = batch_df.where(is_closed).select(f"{_CLOSED}.*")
                records_df = batch_df.where(~is_closed).drop(_CLOSED)
                if self._feed and should_process_input:
                    fields = None if on_records or may_have_late_data else ()
                    feed_context = self._feed.sort_out(
                        self._job, records_df, batch_id, fields
                    )
                    records_df = stack.enter_context(feed_context)
                if on_records and should_process_input:
                    handle_records = partial(on_records, records_df, batch_id)
                    stack.enter_context(meanwhile(self._job.spark, handle_records))
                if may_have_late_data:
                    windows_df = windows_df.union(
                        self._catch_up(records_df, watermark_ms, batch_id)
                    )
                if (
                    has_closed
                    or may_have_late_data
                    or self.closed_until_ms(batch_id) > watermark_ms
                ):
                    on_windows(windows_df, batch_id)

        closed_df = self._closed.select(struct("*").alias(_CLOSED))
        union_df = closed_df.unionByName(self._raw, allowMissingColumns=True)
        self._job.each_batch(_QUERY, union_df, process_batch, cache=False)

    def run(
        self,
        table_name: str,
        finish: Transform = lambda df: df,
        on_totals: BatchHandler | None = None,
        on_records: BatchHandler | None = None,
    ) -> DataFrame:
        """Run the job, append its results to ``table_name``, and return them merged by window.

        ``finish`` may add columns to the results. ``on_totals`` receives the stored totals, across
        all micro-batches so far, for the windows and keys updated by the current micro-batch.
        """
        table = self._job.append_table(table_name, finish(self._closed).schema)

        def write_batch(windows_df: DataFrame, batch_id: int) -> None:
            table.append(finish(windows_df), batch_id)
            if on_totals:
                updated_df = table.read_batch(batch_id)
                if self.has_stragglers:
                    stored_df = self.in_windows_of(table.read(), updated_df)
                    matched_df = join_null_safe(
                        stored_df,
                        updated_df,
                        ["window_start", *self._keys],
                        "left_semi",
                    )
                    updated_df = finish(self._merge(matched_df))
                on_totals(updated_df, batch_id)

        self.each_batch(write_batch, on_records)
        self._job.run()
        return (
            finish(self._merge(table.read())) if self.has_stragglers else table.read()
        )

    @staticmethod
    def in_windows_of(stored_df: DataFrame, windows_df: DataFrame) -> DataFrame:
        """Filter stored rows to the window range of ``windows_df`` for Parquet file skipping."""
        start_ms = unix_millis("window_start")
        min_ms, max_ms = windows_df.agg(F.min(start_ms), F.max(start_ms)).first()
        bounds = (
            timestamp_millis(lit(bound).cast("bigint")) for bound in (min_ms, max_ms)
        )
        return stored_df.where(col("window_start").between(*bounds))

    def _aggregate(self, records_df: DataFrame) -> DataFrame:
        keyed_df = records_df.withColumns(self._derived)
        return aggregate_by_window(
            keyed_df, self._windows.window(), self._keys, self._folds
        )

    def _catch_up(
        self, records_df: DataFrame, watermark_ms: int, batch_id: int
    ) -> DataFrame:
        """Store a batch's late records and return their aggregates for already closed windows."""
        late_df = self._windows.stragglers(records_df.where(self._only), watermark_ms)
        self._stragglers.append(late_df, batch_id)
        return self._aggregate(late_df).where(unix_millis("window_end") <= watermark_ms)

    def _merge(self, partials_df: DataFrame) -> DataFrame:
        agg_exprs = (
            agg_func(name).alias(name) for name, (agg_func, _) in self._folds.items()
        )
        return partials_df.groupBy("window_start", "window_end", *self._keys).agg(
            *agg_exprs
        )
