"""Per-key stateful processing across micro-batches.

Spark's arbitrary stateful operators send all of a key's rows in a batch to one task, unordered.
This module instead prepends each key's stored state to its new rows and applies batch operators,
so a hot key is spread over many tasks and no row passes through Python.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, min_by, struct, unix_micros
from pyspark.sql.types import StructType

from tidetable.operators.joins import join_null_safe
from tidetable.operators.ordered import KeyedOrder
from tidetable.operators.ranking import first_per_group
from tidetable.session import cached, meanwhile
from tidetable.sinks.batch_tables import IS_REVISION, KeyedTable
from tidetable.sources.tables import parse_field_types
from tidetable.streaming.job import StreamJob

_IS_STEP_COLUMN = "_is_step"


def add_totals(
    table: KeyedTable,
    increments: DataFrame,
    batch_id: int,
    remove_if: Column | None = None,
) -> None:
    """Add increments to a table of per-key totals, deleting those that match ``remove_if``."""
    deltas = _sum_by_key(table, increments)
    with table.stored_for(deltas, batch_id) as stored:
        table.upsert(
            _sum_by_key(table, deltas.unionByName(stored)), batch_id, remove_if
        )


class OrderedStateProcessor(ABC):
    """Processes each key's rows by timestamp and tiebreakers, regardless of batch boundaries.

    ``state`` holds each key's values after its latest row. A history table also stores every row
    with its prior state, so when a row arrives out of order, the rows that sort after it are
    recomputed from that point. They are emitted again, flagged with ``is_revision``.
    """

    def __init__(self, job: StreamJob, state: KeyedTable, order_schema: str):
        self._state = state
        self._order = list(parse_field_types(order_schema))
        self._identity = [*self._order, *state.keys]
        self._micros = unix_micros(self._order[0])
        key_ddl, value_ddl = (
            StructType([state.schema[name] for name in names]).toDDL()
            for names in (state.keys, state.values)
        )
        step_ddl = f"{order_schema}, {key_ddl}, own struct<{value_ddl}>, before struct<{value_ddl}>"
        # Key the history by a numeric timestamp, for which Parquet always keeps statistics.
        self._filed = job.keyed_table(
            "state/steps",
            f"micros bigint, {step_ddl}",
            ["micros", *self._identity],
            lookup_by=[],
        )

    @contextmanager
    def take(
        self, batch: DataFrame, batch_id: int, row_count: int | None = None
    ) -> Iterator[DataFrame]:
        """Yield a batch's processed rows and any revisions, and update the state and history.

        A row replaces an earlier one with the same key and ordering values. Pass the batch's
        ``row_count``, if known, to avoid an extra scan.
        """
        state = self._state
        rows = batch.select(
            *self._identity, *state.values, lit(False).alias(IS_REVISION)
        )
        with state.stored_for(rows, batch_id) as initial_state, ExitStack() as stack:
            if self._filed.has_batches(before=batch_id):
                replay_rows = stack.enter_context(
                    cached(self._ahead_of(rows, batch_id))
                )
                if replay_rows.count():
                    rows, initial_state = self._rewind(rows, initial_state, replay_rows)
                    # One late row can trigger a replay of far more rows than the batch contains.
                    row_count = None
            step_columns = {_IS_STEP_COLUMN: lit(True), "own": struct(*state.values)}
            seeded = rows.withColumns(step_columns).unionByName(
                initial_state.withColumn(_IS_STEP_COLUMN, lit(False)),
                allowMissingColumns=True,
            )
            with meanwhile(batch.sparkSession, lambda: self._save(seeded, batch_id)):
                order = KeyedOrder(
                    seeded, state.keys, [_IS_STEP_COLUMN, *self._order], row_count
                )
                steps = stack.enter_context(
                    cached(self._scan(order, seeded).where(_IS_STEP_COLUMN))
                )
                # Upsert first to materialize the cache; concurrent writes would each compute it.
                self._filed.upsert(steps.withColumn("micros", self._micros), batch_id)
                yield steps

    @abstractmethod
    def _scan(self, order: KeyedOrder, rows: DataFrame) -> DataFrame:
        """Add the result columns and a ``before`` struct with the key's state prior to each row."""

    @abstractmethod
    def _save(self, rows: DataFrame, batch_id: int) -> None:
        """Persist each key's state after its latest row."""

    def _ahead_of(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Return the history rows that sort at or after their key's earliest new row."""
        sort_key = struct(*self._order)
        keys = self._state.keys
        (min_micros,) = rows.agg(F.min(self._micros)).first()
        min_sort_keys = rows.groupBy(keys).agg(F.min(sort_key).alias("_start"))
        recent = self._filed.read(before=batch_id).where(
            col("micros") >= lit(min_micros)
        )
        return join_null_safe(recent, min_sort_keys, keys).where(
            sort_key >= col("_start")
        )

    def _rewind(
        self, rows: DataFrame, initial_state: DataFrame, replay_rows: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Merge the rows to replay with the new rows, and roll back the state of their keys."""
        keys = self._state.keys
        revisions = replay_rows.select(
            *self._identity, "own.*", lit(True).alias(IS_REVISION)
        )
        latest_values = (
            min_by(name, IS_REVISION).alias(name) for name in self._state.values
        )
        rows = rows.unionByName(revisions).groupBy(self._identity)
        prior_state = first_per_group(replay_rows, keys, self._order).select(
            *keys, "before.*"
        )
        return (
            rows.agg(*latest_values, F.max(IS_REVISION).alias(IS_REVISION)),
            join_null_safe(initial_state, prior_state, keys, "left_anti").unionByName(
                prior_state
            ),
        )


class RunningTotals(OrderedStateProcessor):
    """Replaces increments with running totals; ``NAME_before`` excludes the current row."""

    def _scan(self, order: KeyedOrder, rows: DataFrame) -> DataFrame:
        value_columns = self._state.values
        totals = order.running(
            rows, **{name: (F.sum, col(name)) for name in value_columns}
        )
        prior_values = [col(f"{name}_before").alias(name) for name in value_columns]
        return totals.withColumn("before", struct(prior_values))

    def _save(self, rows: DataFrame, batch_id: int) -> None:
        self._state.upsert(_sum_by_key(self._state, rows), batch_id)


class PreviousValues(OrderedStateProcessor):
    """Adds ``previous_NAME`` lag columns. Evicts keys whose latest row matches ``evict_if``."""

    def __init__(
        self,
        job: StreamJob,
        state: KeyedTable,
        order_schema: str,
        evict_if: Column | None = None,
    ):
        super().__init__(job, state, order_schema)
        self._forget_if = evict_if

    def _scan(self, order: KeyedOrder, rows: DataFrame) -> DataFrame:
        lag_columns = {f"previous_{name}": name for name in self._state.values}
        lagged = order.previous(rows, **lag_columns)
        prior_values = [
            col(lag_name).alias(name) for lag_name, name in lag_columns.items()
        ]
        return lagged.withColumn("before", struct(prior_values))

    def _save(self, rows: DataFrame, batch_id: int) -> None:
        latest_first = [desc(name) for name in self._order]
        latest_rows = first_per_group(
            rows.where(_IS_STEP_COLUMN), self._state.keys, latest_first
        )
        self._state.upsert(latest_rows, batch_id, self._forget_if)


def _sum_by_key(table: KeyedTable, rows: DataFrame) -> DataFrame:
    return rows.groupBy(table.keys).agg(
        *(F.sum(name).alias(name) for name in table.values)
    )
