"""Read a table with its declared schema, whatever its format. Schemas are never inferred."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from tidetable import files
from tidetable.sinks.batch_tables import AppendTable, KeyedTable
from tidetable.sources import kafka
from tidetable.sources.lines import number_lines, read_file_lines
from tidetable.sources.tables import (
    SOURCE_FILE,
    TABLES,
    Format,
    Location,
    Source,
    Table,
    find_table_address,
    resolve_location,
)

# Quoted fields may contain commas, doubled quotes and line breaks. A null sentinel that no file
# uses makes Spark distinguish an unquoted empty field (null) from a quoted one (empty string).
CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "nullValue": "\uffffnull\uffff",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "mode": "FAILFAST",
}

# A CSV file with multiline fields is not splittable. If this setting is unset, batch jobs scan
# for such fields first, and streams assume that they may be present.
CSV_LINE_BREAKS_SETTING = "spark.tidetable.csvLineBreaks"
_CLOSED_FIELD_PATTERN = '(?:(?:"[^"]*+")++|(?!")[^,]*+)'

# By default, Spark skips files more than a week older than the latest one.
_NO_AGE_LIMIT = "36500d"


def read_table(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Read a table's current contents. CSV columns are mapped by position.

    Undecodable messages in a typed Kafka topic are dropped.
    """
    df = read_table_with_source_file(spark, source, table)
    return df.drop(SOURCE_FILE) if table.file_format is Format.TEXT_LINES else df


def read_table_with_source_file(
    spark: SparkSession, source: Source, table: Table
) -> DataFrame:
    """Read a table like ``read_table``, but keep the ``SOURCE_FILE`` column for text lines."""
    location = resolve_location(spark, source, table)
    if location.format is Format.KAFKA:
        messages = kafka.read_messages(spark, spark.read, location.address, table)
        return kafka.split_undecodable(messages, table)[0]
    if location.format is Format.KEYED_TABLE:
        return KeyedTable.open(spark, location.address).read().select(table.columns)
    return number_lines(_read_files(spark, spark.read, location, table))


def read_stream(
    spark: SparkSession,
    location: Location,
    table: Table,
    trigger_limits: Mapping[str, int],
    skipped_files: DataFrame | None = None,
) -> DataFrame:
    """Stream a table's files with trigger limits, except ``skipped_files`` (see ``list_files``)."""
    if location.format is Format.KEYED_TABLE:
        raise ValueError(
            f"{location.address} is rewritten as it grows and cannot be followed"
        )
    reader = spark.readStream.options(maxFileAge=_NO_AGE_LIMIT, **trigger_limits)
    if files.is_file(spark, location.address):
        # A file stream requires a directory or a glob, so wrap a single file name in a glob.
        directory, name = posixpath.split(location.address)
        location = Location(posixpath.join(directory, f"{{{name}}}"), location.format)
    elif AppendTable.is_at(spark, location.address):
        reader = reader.option("recursiveFileLookup", True)
    stream = _read_files(spark, reader, location, table)
    if skipped_files is None:
        return stream
    with_path = stream.withColumn("_file", col("_metadata.file_path"))
    return with_path.join(skipped_files.toDF("_file"), "_file", "left_anti").drop(
        "_file"
    )


def list_files(spark: SparkSession, location: Location, table: Table) -> DataFrame:
    """List the current non-empty data files of a Parquet table."""
    df = spark.read.schema(table.schema).parquet(location.address)
    return df.select("_metadata.file_path").distinct()


def register_table(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Register a table as a temporary view under its name, and return the view."""
    read_table(spark, source, table).createOrReplaceTempView(table.name)
    return spark.table(table.name)


def register_all(spark: SparkSession, source: Source) -> list[str]:
    """Register every table in the source as a temporary view, and return the view names."""
    available_tables = [
        table for table in TABLES if find_table_address(spark, source, table)
    ]
    for table in available_tables:
        register_table(spark, source, table)
    return [table.name for table in available_tables]


def _read_files(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    location: Location,
    table: Table,
) -> DataFrame:
    if location.format is Format.TEXT_LINES:
        return read_file_lines(reader, location.address, table)
    reader = reader.schema(table.schema)
    if location.format is Format.CSV_WITH_HEADER:
        multi_line = (
            spark.conf.get(CSV_LINE_BREAKS_SETTING, None)
            or isinstance(reader, DataStreamReader)
            or _has_unclosed_quotes(spark, location.address)
        )
        return reader.csv(
            location.address, header=True, multiLine=multi_line, **CSV_OPTIONS
        )
    placeholder_cols = (
        [f"'' AS {SOURCE_FILE}"] if table.file_format is Format.TEXT_LINES else []
    )
    return reader.parquet(location.address).selectExpr(
        *table.columns, *placeholder_cols
    )


def _has_unclosed_quotes(spark: SparkSession, path: str) -> bool:
    is_closed = col("value").rlike(
        rf"\A{_CLOSED_FIELD_PATTERN}(?:,{_CLOSED_FIELD_PATTERN})*+\z"
    )
    return not spark.read.text(path).where(~is_closed).isEmpty()
