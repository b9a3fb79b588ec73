"""Sessionization: group each key's activity into sessions separated by an inactivity gap.

Activity is represented as spans: rows with the keys, a start and an end time, and additive
totals. Both single records and complete sessions are spans, so the same step merges stored
sessions and new records.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tidetable.functions.numbers import floor_to
from tidetable.operators.ordered import AggregateSpec, KeyedOrder


@dataclass(frozen=True)
class SessionSpec:
    """The columns of a span and the maximum inactivity gap within a session.

    ``extremes`` maps additional columns to their aggregate function, ``min`` or ``max``.
    """

    keys: Sequence[str]
    first: str
    last: str
    totals: Sequence[str]
    gap: int
    extremes: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)

    def condense(self, records: DataFrame) -> DataFrame:
        """Pre-aggregate records into one span per key and time bucket of width ``gap``.

        Records in a bucket always share a session, so this map-side aggregation is lossless.
        """
        bucket = floor_to(col(self.first), self.gap).alias("_cell")
        agg_exprs = (
            agg_fn(name).alias(name) for name, (agg_fn, _) in self._folds().items()
        )
        return records.groupBy(*self.keys, bucket).agg(*agg_exprs).drop("_cell")

    def merge(self, spans: DataFrame) -> DataFrame:
        """Merge spans that overlap or are at most ``gap`` apart into sessions."""
        order = KeyedOrder(spans, self.keys, [self.first, self.last])
        spans = order.running(order.sliced(spans), _reach=(F.max, col(self.last)))
        within_gap = col(self.first) - col("_reach_before") <= self.gap
        return order.runs(spans, within_gap, "_session", **self._folds()).drop(
            "_session"
        )

    def _folds(self) -> dict[str, AggregateSpec]:
        agg_fns = {self.first: F.min, self.last: F.max} | dict.fromkeys(
            self.totals, F.sum
        )
        agg_fns |= self.extremes
        return {name: (agg_fn, col(name)) for name, agg_fn in agg_fns.items()}
