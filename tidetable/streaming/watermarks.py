"""Deterministic watermarks that detect late records regardless of batch boundaries.

Spark's built-in watermark advances once per micro-batch and silently drops late rows. This module
computes lateness as a column, so late records can be retained and a replay gives the same result.
Records must have the columns ``arrived_at`` and ``event_ms``.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    least,
    lit,
    timestamp_millis,
    unix_micros,
    unix_millis,
    when,
)

from tidetable.functions.numbers import floor_to
from tidetable.functions.times import HOUR_MS, MINUTE_MS, window_end_ms, window_start
from tidetable.operators.ordered import KeyedOrder
from tidetable.session import cached, meanwhile
from tidetable.streaming.job import StreamJob
from tidetable.streaming.windows import ArrivalWindows, apply_watermark

_IS_MARKER = "arrived_at IS NULL"
# Intervals to search for a marker before a batch; if none is found, the full timeline is read.
_LOOKBACKS_MS = (MINUTE_MS, 48 * HOUR_MS)


@dataclass(frozen=True, kw_only=True)
class ArrivalWatermarkWindows(ArrivalWindows):
    """Tumbling event-time windows closed by an arrival-time watermark.

    The watermark is the arrival time rounded down to a multiple of ``tick_ms``, minus
    ``grace_ms``. A record is late if its window ends at or before the watermark at its arrival,
    so a producer whose clock runs ahead cannot make other records late.
    """

    tick_ms: int
    grace_ms: int

    def window(self, column: str = "event_time") -> Column:
        """Return the window expression for grouping on-time records."""
        return super().window(column)

    def is_late(self) -> Column:
        """Return a predicate for records whose window had closed when they arrived."""
        return window_end_ms(col("event_ms"), self.width_ms) <= self._watermark_ms()

    def late(self, records: DataFrame) -> DataFrame:
        """Return the late records, with the ``window_start`` they missed and ``watermark_at``."""
        return records.where(self.is_late()).withColumns(
            {
                "window_start": window_start(col("event_ms"), self.width_ms),
                "watermark_at": timestamp_millis(self._watermark_ms()),
            }
        )

    def clocked(
        self, job: StreamJob, records: DataFrame, raw: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the on-time records, with a watermarked ``event_time``, and the raw input.

        Spark's watermark tracks the maximum event time, which one faulty clock can push years
        ahead. Spark uses the minimum of multiple watermarks, so a second one on the raw input caps
        it based on arrival time. Late records contribute their arrival-time watermark to the
        record stream, so that its watermark is never the lower one.
        """
        is_late = self.is_late()
        watermark = timestamp_millis(self._watermark_ms())
        ticks = job.ticks().select(watermark.alias("event_time"))
        event_time = when(is_late, watermark).otherwise(timestamp_millis("event_ms"))
        on_time = apply_watermark(
            records.withColumn("event_time", event_time), ticks, 0, keep=~is_late
        )
        arrivals = raw.withColumn("event_time", watermark)
        watermarked_raw = apply_watermark(
            arrivals, ticks, job.options.clock_tolerance_ms, keep=lit(True)
        )
        return on_time, watermarked_raw.drop("event_time")

    def may_straggle(self, watermark_ms: int) -> Column:
        """Return a predicate for records whose arrival-time watermark is behind the stream's."""
        return self._watermark_ms() < watermark_ms

    def stragglers(self, records: DataFrame, watermark_ms: int) -> DataFrame:
        """Return the records that arrived on time but were read after their window had closed."""
        is_closed = window_end_ms(col("event_ms"), self.width_ms) <= watermark_ms
        delayed = records.where(is_closed & ~self.is_late())
        return delayed.withColumn("event_time", timestamp_millis("event_ms"))

    def _watermark_ms(self) -> Column:
        return floor_to(unix_millis("arrived_at"), self.tick_ms) - self.grace_ms


class EventWatermarkWindows:
    """Tumbling event-time windows closed by the event times observed in a topic.

    A window is closed by the first record whose event time is at least ``grace_ms`` past its end,
    and records for that window that arrive afterwards are late. Event time is capped at the
    record's arrival time, so a clock that runs ahead cannot close windows early.

    Only an *overdue* record, one that arrives after its window's grace period, can be late. A
    timeline table stores the overdue records still considered on time, and *markers* recording
    when the watermark passed each window end. An out-of-order batch is evaluated at its position
    in the timeline and may reclassify stored records as late.
    """

    def __init__(
        self, job: StreamJob, name: str, schema: str, width_ms: int, grace_ms: int
    ):
        self._width_ms = width_ms
        self._grace_ms = grace_ms
        entry_ddl = f"micros bigint, end_ms bigint, {schema}"
        keys = ["micros", "end_ms", "msg_id"]
        self._timeline = job.keyed_table(name, entry_ddl, keys, lookup_by=[])

    @contextmanager
    def late(self, batch: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield the records that a micro-batch identifies as late, each once across all batches.

        ``closed_at`` is an arrival time, earlier than the record's, by which its window had closed.
        """
        entries = self._entries(batch).withColumn("is_new", lit(True))
        if self._timeline.has_batches(before=batch_id):
            stored = self._stored_for(batch, batch_id).withColumn("is_new", lit(False))
            entries = entries.unionByName(stored)
        marker_time = expr(f"IF({_IS_MARKER}, timestamp_micros(micros), NULL)")
        # A marker also closes all earlier windows, so scan in descending order of window end.
        with cached(entries.selectExpr("*", "-end_ms AS backwards")) as entries:
            order = KeyedOrder(entries, [], ["backwards", "msg_id"])
            classified = order.running(entries, closed_at=(F.min, marker_time))
            classified = classified.selectExpr(
                "*", "(closed_at < arrived_at) IS TRUE AS is_late"
            )
            changes = classified.where("is_new != is_late")
            save = partial(
                self._timeline.upsert, changes, batch_id, remove_if=col("is_late")
            )
            with cached(classified), meanwhile(batch.sparkSession, save):
                yield classified.where("is_late").select(*batch.columns, "closed_at")

    def _entries(self, batch: DataFrame) -> DataFrame:
        """Reduce a batch to its overdue records and one marker per window end."""
        event_ms = col("event_ms")
        arrived_ms = unix_millis("arrived_at")
        closed_end_ms = floor_to(
            least(event_ms, arrived_ms) - self._grace_ms, self._width_ms
        )
        rows = batch.withColumn("micros", unix_micros("arrived_at"))
        markers = rows.groupBy(closed_end_ms.alias("end_ms")).agg(
            F.min("micros").alias("micros")
        )
        overdue = rows.withColumn(
            "end_ms", window_end_ms(event_ms, self._width_ms)
        ).where(col("end_ms") <= arrived_ms - self._grace_ms)
        return overdue.unionByName(markers, allowMissingColumns=True)

    def _stored_for(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the timeline entries relevant to a batch, usually only the most recent ones.

        A marker's event time never exceeds its arrival time, so a marker preceding the batch
        supersedes all markers that arrived before its event time.
        """
        stored = self._timeline.read(before=batch_id)
        micros = col("micros")
        batch_start = lit(batch.agg(F.min(unix_micros("arrived_at"))).first()[0]).cast(
            "bigint"
        )
        markers = stored.where(_IS_MARKER).where(micros < batch_start)
        for lookback_ms in _LOOKBACKS_MS:
            recent_markers = markers.where(micros >= batch_start - lookback_ms * 1_000)
            (end_ms,) = recent_markers.agg(F.max("end_ms")).first()
            if end_ms is not None:
                return stored.where(micros >= (end_ms + self._grace_ms) * 1_000)
        return stored
