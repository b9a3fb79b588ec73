"""Build test rows and write them as input tables."""

from __future__ import annotations

import datetime as dt
import itertools
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tidetable.sources.tables import Table, parse_field_types

START = dt.datetime(2021, 3, 2, 23, 58)
START_MS = 1_614_729_480_000

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_ids = itertools.count(1)


def timestamp_at(seconds: float) -> dt.datetime:
    """Return the UTC timestamp ``seconds`` after ``START``."""
    return START + dt.timedelta(seconds=seconds)


def ms(seconds: float) -> int:
    """Return the same instant as ``timestamp_at`` in epoch milliseconds."""
    return START_MS + round(seconds * 1000)


def audit_record(
    arrived: float,
    *,
    happened: float | None = None,
    user: str | None = "Ann",
    entity: str = "Customer",
    operation: str = "Query",
    duration: int | None = 1,
    changes: int | None = 1,
) -> tuple:
    """Build a row for the typed audit topic.

    ``arrived`` (arrival time) and ``happened`` (event time) are in seconds after ``START``.
    """
    event_ms = ms(arrived if happened is None else happened)
    return (
        next(_ids),
        timestamp_at(arrived),
        1,
        user,
        entity,
        operation,
        event_ms,
        duration,
        changes,
    )


def make_audit_line(arrived: float, **details) -> tuple:
    """Build a row containing a quoted CSV line for the audit file source."""
    line_id, arrived_at, *fields = audit_record(arrived, **details)
    return line_id, arrived_at, ",".join(f'"{field}"' for field in fields)


def audit_message(arrived: float, **details) -> tuple:
    """Build a message for the raw audit topic."""
    msg_id, arrived_at, *fields = audit_record(arrived, **details)
    return msg_id, arrived_at, None, ",".join(map(str, fields))


def write_tables(tables_dir: Path, tables: Mapping[Table, Sequence[tuple]]) -> str:
    """Append one Parquet file to each table under ``tables_dir`` and return the directory."""
    for table, rows in tables.items():
        types = parse_field_types(table.schema)
        schema = pa.schema(
            (name, _ARROW_TYPES[sql_type]) for name, sql_type in types.items()
        )
        records = [dict(zip(types, row, strict=True)) for row in rows]
        table_path = tables_dir / f"{table.name}.parquet"
        table_path.mkdir(parents=True, exist_ok=True)
        # Write, then rename atomically so a streaming reader never sees a partial file.
        pq.write_table(pa.Table.from_pylist(records, schema), table_path / "_next")
        (table_path / "_next").rename(
            table_path / f"part-{len(list(table_path.iterdir())):04d}.parquet"
        )
    return str(tables_dir)
