"""Skew-aware window operations: running aggregates, lag, and runs of consecutive rows.

``Window.partitionBy(key).orderBy(...)`` sends all rows of a key to one task. Here a skewed key is
range-partitioned into slices, and each slice is its own window partition. The aggregate of all
earlier slices is computed with a map-side aggregation and prepended to each slice as one seed
row. The rows are shuffled once, as with a plain window, and the result is the same.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lag,
    lit,
    struct,
    substring,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from tidetable.operators import skew
from tidetable.operators.skew import KEY_HASH
from tidetable.session import materialize

# Any value is a valid slice boundary, so strings are truncated to keep the query plan small.
MAX_BOUNDARY_TEXT_LENGTH = 64

AggregateSpec = tuple[Callable[[str], Column], Column]
"""An aggregate function that can merge its own partial results (sum, min or max), and its input."""

_POSITION = "_position"
_SLICE = "_slice"
_IS_ROW = "_is_row"
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


class KeyedOrder:
    """A skew-aware window, partitioned by ``keys`` and sorted ascending by ``order_by``.

    The constructor counts ``df`` and, if it is large, samples it to choose slice boundaries.
    Boundaries only affect load balancing: the methods are exact for any DataFrame with these
    columns, so planning can use a cheaper DataFrame than the one processed. Pass an approximate
    ``row_count`` to skip the count. Empty ``keys`` gives a single global ordering.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        row_count: int | None = None,
    ):
        self._keys = list(keys)
        self._order = list(order_by)
        boundaries = self._find_cuts(df, row_count)
        self._heavy_keys = sorted({key_hash for key_hash, _ in boundaries})
        self._cuts = [position for _, position in boundaries]
        self._partition = [*keys, _SLICE] if boundaries else self._keys

    @property
    def has_heavy_ties(self) -> bool:
        """Whether many rows tie on the sort key. Ties cannot be split, so pre-aggregate them."""
        return len(set(self._cuts)) < len(self._cuts)

    def running(self, df: DataFrame, **specs: AggregateSpec) -> DataFrame:
        """Add running aggregates: ``NAME`` includes the current row, ``NAME_before`` omits it."""
        return self._running(df, self._order, specs)

    def previous(self, df: DataFrame, **columns: str) -> DataFrame:
        """For each ``new_name=column``, add that column's value from the key's previous row."""
        window = self._window(self._order)
        window_cols = {
            name: lag(column).over(window) for name, column in columns.items()
        }
        if not self._cuts:
            return df.withColumns(window_cols)
        row_struct = struct(*dict.fromkeys([*self._order, *columns.values()]))
        seeds = self._seeds(
            df.withColumn("_last", row_struct), {"_last": F.max("_last")}
        )
        return self._scan(df, seeds.select(*self._partition, "_last.*"), window_cols)

    def runs(
        self, df: DataFrame, continues_run: Column, run_col: str, **specs: AggregateSpec
    ) -> DataFrame:
        """Aggregate each run of consecutive rows, numbered from 1 per key in ``run_col``.

        A run starts wherever ``continues_run`` is false or null, as it must be on a key's first
        row. Rows that tie on the sort key share a run. Each slice aggregates its own part of a
        run, and only those partial aggregates are merged.
        """
        inputs, aggregates = _split_aggregate_specs(specs)
        agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        is_run_start = when(continues_run, 0).otherwise(1)
        run_number = F.sum(is_run_start).over(self._window(self._order))
        numbered = self.sliced(df).withColumn(run_col, run_number).withColumns(inputs)
        partials = numbered.groupBy(*self._partition, run_col).agg(*agg_exprs)
        if not self._cuts:
            return partials
        is_first_part = (col(run_col) > 0).cast("int")
        partials = self._running(
            materialize(partials), [run_col], {"_run": (F.sum, is_first_part)}
        )
        return partials.groupBy(*self._keys, col("_run").alias(run_col)).agg(*agg_exprs)

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add each row's slice id. The column is retained so ``runs`` can reuse a scan's shuffle.

        The id is found by binary search over the boundaries, one projection per step. A
        non-skewed key has no boundary within its rows, so they all get the same id.
        """
        if not self._cuts or _SLICE in df.columns:
            return df
        position = struct(skew.hash_keys(self._keys), *self._order)
        dtype = df.select(position).schema[0].dataType.toNullable()
        df = df.withColumns({_POSITION: position.cast(dtype), _SLICE: lit(0)})
        for bit in reversed(range(len(self._cuts).bit_length())):
            pivots = self._cuts[(1 << bit) - 1 :: 2 << bit]
            boundary = get(
                from_json(lit(f"[{','.join(pivots)}]"), ArrayType(dtype)), _SLICE
            )
            in_upper_half = when(boundary <= col(_POSITION), 1).otherwise(0)
            df = df.withColumn(_SLICE, 2 * col(_SLICE) + in_upper_half)
        return df.drop(_POSITION)

    def _window(self, order_by: Sequence[str]) -> WindowSpec:
        return Window.partitionBy(*self._partition).orderBy(*order_by)

    def _running(
        self, df: DataFrame, order_by: list[str], specs: Mapping[str, AggregateSpec]
    ) -> DataFrame:
        inputs, aggregates = _split_aggregate_specs(specs)
        df = df.withColumns(inputs)
        window = self._window(order_by)
        window_cols = {}
        for name, aggregate in aggregates.items():
            window_cols[name] = aggregate.over(window.rowsBetween(*_CUMULATIVE_FRAME))
            window_cols[f"{name}_before"] = aggregate.over(
                window.rowsBetween(*_PRECEDING_FRAME)
            )
        if not self._cuts:
            return df.withColumns(window_cols)
        return self._scan(df, self._seeds(df, aggregates), window_cols)

    def _seeds(self, df: DataFrame, aggregates: dict[str, Column]) -> DataFrame:
        """Build seed rows for a skewed key's slices, each aggregating all of its earlier slices."""
        window = (
            Window.partitionBy(*self._keys)
            .orderBy(_SLICE)
            .rowsBetween(*_PRECEDING_FRAME)
        )
        return (
            self.sliced(df.where(skew.is_key_hash_in(self._keys, self._heavy_keys)))
            .groupBy(_SLICE, *self._keys)
            .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
            .withColumns(
                {name: aggregate.over(window) for name, aggregate in aggregates.items()}
            )
            .where(" OR ".join(f"{name} IS NOT NULL" for name in aggregates))
        )

    def _scan(
        self, df: DataFrame, seeds: DataFrame, window_cols: dict[str, Column]
    ) -> DataFrame:
        """Evaluate window columns with seed rows, which sort first (earlier or null sort key)."""
        data_rows = self.sliced(df).withColumn(_IS_ROW, lit(True))
        scanned = data_rows.unionByName(seeds, allowMissingColumns=True).withColumns(
            window_cols
        )
        return scanned.where(_IS_ROW).select(
            *dict.fromkeys([*df.columns, *window_cols])
        )

    def _find_cuts(self, df: DataFrame, row_count: int | None) -> list[Row]:
        """Return each slice boundary's key hash and JSON-encoded position, in ascending order."""
        slice_size = skew.compute_slice_size(df, row_count)
        if slice_size is None:
            return []
        fraction = skew.compute_sample_fraction(slice_size)
        str_cols = [
            name for name, dtype in df.select(self._order).dtypes if dtype == "string"
        ]
        row_number = F.row_number().over(
            Window.partitionBy(KEY_HASH).orderBy(*self._order)
        )
        return (
            df.select(skew.hash_keys(self._keys), *self._order)
            .sample(fraction, seed=0)
            .withColumns(
                {
                    name: substring(name, 1, MAX_BOUNDARY_TEXT_LENGTH)
                    for name in str_cols
                }
            )
            .withColumn("_place", row_number)
            .where(col("_place") % round(fraction * slice_size) == 0)
            .orderBy(KEY_HASH, "_place")
            .limit(skew.MAX_SLICES)
            .select(KEY_HASH, to_json(struct(KEY_HASH, *self._order)))
            .collect()
        )


def _split_aggregate_specs(
    specs: Mapping[str, AggregateSpec],
) -> tuple[dict[str, Column], dict[str, Column]]:
    """Return each spec's input expression, and its aggregate over the column of the same name."""
    return (
        {name: value for name, (_, value) in specs.items()},
        {name: agg_func(name) for name, (agg_func, _) in specs.items()},
    )
