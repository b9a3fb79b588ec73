"""Input table definitions, schemas and location resolution."""

from __future__ import annotations

import enum
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tidetable import files
from tidetable.sinks.batch_tables import KeyedTable

Source = str | Mapping[str, str]
"""A job's input: a directory of tables stored by name, or a mapping of table name to address."""


def parse_field_types(schema: str) -> dict[str, str]:
    """Map the column names of a flat ``name type, ...`` schema to their types."""
    return dict(field.split() for field in schema.split(","))


class Format(enum.Enum):
    """The storage format of a table."""

    PARQUET = enum.auto()
    KEYED_TABLE = enum.auto()
    CSV_WITH_HEADER = enum.auto()
    TEXT_LINES = enum.auto()
    KAFKA = enum.auto()


@dataclass(frozen=True)
class Table:
    """An input table; ``file_format`` is the fallback format when its files are not Parquet."""

    name: str
    schema: str
    file_format: Format

    @property
    def columns(self) -> list[str]:
        """The column names in their declared order."""
        return list(parse_field_types(self.schema))


@dataclass(frozen=True)
class Location:
    """The address and format of one table."""

    address: str
    format: Format


ORDER_FIELDS = (
    "order_id bigint, customer_name string, product string, order_date string, "
    "quantity int, rate double, tags string"
)
SCORE_FIELDS = "student string, subject string, class_score double, test_score double"
AUDIT_FIELDS = (
    "audit_id bigint, user_name string, entity string, operation_name string, "
    "event_ms bigint, duration int, change_count int"
)
BROWSER_FIELDS = (
    "event_id bigint, user_name string, action_name string, event_ms bigint"
)

_DELIVERED_LINE_FIELDS = "line_id bigint, file_name string, line_no int, delivered_at timestamp, line_text string"
_STREAMED_LINE_FIELDS = "line_id bigint, arrived_at timestamp, line_text string"
_MESSAGE_METADATA_FIELDS = "msg_id bigint, arrived_at timestamp"

SALES_ORDERS = Table("sales_orders", ORDER_FIELDS, Format.CSV_WITH_HEADER)
PRODUCT_VENDOR = Table(
    "product_vendor", "product string, vendor string", Format.CSV_WITH_HEADER
)
STUDENT_SCORES = Table("student_scores", SCORE_FIELDS, Format.CSV_WITH_HEADER)
BROWSER_EVENTS = Table("browser_events", BROWSER_FIELDS, Format.CSV_WITH_HEADER)
AUDIT_HISTORY = Table("audit_history", AUDIT_FIELDS, Format.CSV_WITH_HEADER)
ORDER_FILE_LINES = Table("order_file_lines", _DELIVERED_LINE_FIELDS, Format.TEXT_LINES)
AUDIT_FILE_LINES = Table("audit_file_lines", _STREAMED_LINE_FIELDS, Format.TEXT_LINES)
BROWSER_FILE_LINES = Table(
    "browser_file_lines", _STREAMED_LINE_FIELDS, Format.TEXT_LINES
)
AUDIT_TRAIL = Table(
    "audit_trail", f"{_MESSAGE_METADATA_FIELDS}, {AUDIT_FIELDS}", Format.PARQUET
)
AUDIT_MESSAGES = Table(
    "audit_messages",
    f"{_MESSAGE_METADATA_FIELDS}, msg_key string, payload string",
    Format.PARQUET,
)

# An input file's name within its directory, used to break ties between files with the same
# arrival time. It is empty for lines that are stored as a table.
SOURCE_FILE = "source_file"

# The sort keys that define arrival order within a watched directory and within a topic.
LINE_ARRIVAL_FIELDS = f"arrived_at timestamp, {SOURCE_FILE} string, line_id bigint"
MESSAGE_ARRIVAL_FIELDS = "arrived_at timestamp, msg_id bigint"
LINE_ARRIVAL_ORDER = tuple(parse_field_types(LINE_ARRIVAL_FIELDS))
MESSAGE_ARRIVAL_ORDER = tuple(parse_field_types(MESSAGE_ARRIVAL_FIELDS))

TOPICS = (AUDIT_TRAIL, AUDIT_MESSAGES)
TABLES = (
    SALES_ORDERS,
    PRODUCT_VENDOR,
    STUDENT_SCORES,
    BROWSER_EVENTS,
    AUDIT_HISTORY,
    ORDER_FILE_LINES,
    AUDIT_FILE_LINES,
    BROWSER_FILE_LINES,
    *TOPICS,
)


def find_table_address(spark: SparkSession, source: Source, table: Table) -> str | None:
    """Return the table's address, or None if it is not in the source.

    In a directory, a table is the file or subdirectory ``NAME.parquet``, ``NAME.csv`` or ``NAME``.
    """
    if isinstance(source, Mapping):
        return source.get(table.name)
    candidates = (
        f"{source}/{table.name}{suffix}" for suffix in (".parquet", ".csv", "")
    )
    return next((path for path in candidates if files.exists(spark, path)), None)


def resolve_location(spark: SparkSession, source: Source, table: Table) -> Location:
    """Locate a table in a source and detect its format."""
    address = find_table_address(spark, source, table)
    if address is None:
        raise FileNotFoundError(f"no table {table.name} in {source}")
    address = str(address).rstrip("/")
    if address.startswith("kafka://"):
        return Location(address, Format.KAFKA)
    if KeyedTable.is_at(spark, address):
        return Location(address, Format.KEYED_TABLE)
    name = (
        address
        if address.endswith(".parquet")
        else files.find_data_file(spark, address) or ""
    )
    return Location(
        address, Format.PARQUET if name.endswith(".parquet") else table.file_format
    )
