"""File outputs of batch jobs."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections.abc import Iterable, Mapping
from functools import partial
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    substring,
    translate,
    when,
)
from pyspark.sql.types import StringType, StructField

from tidetable import files
from tidetable.operators.joins import broadcast_if_small, size_in_bytes
from tidetable.operators.ordered import KeyedOrder
from tidetable.session import materialize, run_concurrently
from tidetable.sinks.concatenation import concatenate_files

# Approximate maximum number of bytes that one task writes in a delimited export.
PART_BYTES_SETTING = "spark.tidetable.exportPartBytes"
PART_BYTES = 32 * 2**20


def write_tables(
    directory: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write Parquet tables concurrently, failing if any exists, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    paths = {name: f"{directory}/{name}" for name in tables}
    run_concurrently(
        spark, *(partial(tables[name].write.parquet, paths[name]) for name in tables)
    )
    return {
        name: spark.read.schema(df.schema).parquet(paths[name])
        for name, df in tables.items()
    }


def publish_result(df: DataFrame, output_dir: str | None) -> DataFrame:
    """Return a job's single result, written as the table ``result`` if ``output_dir`` is set."""
    return write_tables(output_dir, {"result": df})["result"] if output_dir else df


def export_delimited(
    df: DataFrame, directory: str, name: str, delimiter: str = ",", file_count: int = 1
) -> DataFrame:
    """Overwrite the previous export with headerless files, and return their rows with ``file_no``.

    The files are ``NAME.csv``, ``NAME-2.csv`` and so on. On a local or mounted file system, a large
    file is written in parts that are concatenated in parallel; remote storage allows only one
    writer per file. Once all files are staged, each is renamed over its previous version. Leftover
    files from the previous export are replaced by empty ones.
    """
    if file_count < 1 or len(delimiter) != 1 or delimiter in '"\r\n':
        raise ValueError(
            "an export needs a file, and one character that is no quote or line break"
        )
    spark, directory = df.sparkSession, str(directory)
    fields = (_encode_csv_field(field, delimiter) for field in df.schema)
    lines = df.select(concat_ws(delimiter, *fields).alias("line"))
    names = [
        f"{name}.csv",
        *(f"{name}-{number}.csv" for number in range(2, file_count + 1)),
    ]
    name_regex = re.compile(rf"{re.escape(name)}-[1-9][0-9]*\.csv")
    stale = sorted(
        set(filter(name_regex.fullmatch, files.list_names(spark, directory)))
        - set(names)
    )

    with files.temporary_sibling(spark, f"{directory}/{name}") as staging:
        parts = _write_lines(lines, staging, file_count)
        for target, part in zip_longest([*names, *stale], parts):
            if part is None:
                files.write_text_atomic(spark, f"{staging}/{target}", "")
            files.replace_file(
                spark, f"{staging}/{part or target}", f"{directory}/{target}"
            )

    sep_pattern = rf"\x{{{ord(delimiter):x}}}"
    records = _read_records(
        spark, [f"{directory}/{file}" for file in names], sep_pattern
    )
    field_pattern = lit(rf'((?:"[^"]*+")++|[^{sep_pattern}]*+){sep_pattern}')
    raw_fields = regexp_extract_all(concat("value", lit(delimiter)), field_pattern, 1)
    values = (
        _decode_csv_field(col("texts")[i], field) for i, field in enumerate(df.schema)
    )
    number = regexp_extract("file", rf"\A\Q{name}\E-([0-9]+)", 1).try_cast("int")
    file_no = coalesce(number, lit(1)).alias("file_no")
    return records.withColumn("texts", raw_fields).select(*values, file_no)


def _write_lines(lines: DataFrame, directory: str, file_count: int) -> list[str]:
    """Write lines evenly to at most ``file_count`` files in a new directory; return their names."""
    spark, parts_per_file = lines.sparkSession, 1
    part_bytes = int(spark.conf.get(PART_BYTES_SETTING, str(PART_BYTES)))
    if files.is_local(spark, directory):
        parts_per_file = max(
            1, math.ceil(size_in_bytes(lines) / (file_count * part_bytes))
        )
    lines.repartition(file_count * parts_per_file).write.text(directory)
    parts = [
        part for part in files.list_names(spark, directory) if part.startswith("part-")
    ]
    if parts_per_file == 1:
        return parts
    parts_by_file = {f"joined-{i}": parts[i::file_count] for i in range(file_count)}
    concatenate_files(spark, directory, parts_by_file, part_bytes)
    return list(parts_by_file)


def _read_records(spark: SparkSession, paths: list[str], sep_pattern: str) -> DataFrame:
    """Read delimited files by split; return each record's ``file`` and its text as ``value``.

    Spark's CSV reader cannot split files in multiline mode. Here, most lines are recognized as
    complete records on their own, and only the ambiguous ones are materialized and shuffled.
    An ambiguous line continues a record if an odd number of quotes precede it in its file.
    ``sep_pattern`` is the regex for the delimiter.
    """
    lines = spark.read.text(paths, lineSep="\n").selectExpr(
        "_metadata.file_name AS file",
        "_metadata.file_block_start AS block",
        "value",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS odd""",
    )
    # If the line started inside a quoted field, its first unescaped quote would close that field,
    # and only a delimiter could follow.
    starts_record = col("value").rlike(rf'\A(?:[^"]*+"")*+[^"]*+"[^{sep_pattern}]')
    is_complete = starts_record & (col("odd") == 0)
    ambiguous = materialize(
        lines.where(~is_complete).withColumn("row", monotonically_increasing_id())
    )
    if ambiguous.where("odd = 1").isEmpty():
        return lines.select("file", "value")

    order = KeyedOrder(ambiguous, ["file"], ["block", "row"])
    running_counts = order.running(ambiguous, seen=(F.sum, col("odd")))
    # A multiline record runs from one line with an odd quote count to the next; any line outside
    # such a range is a complete record.
    record_key = expr("(seen + 1) DIV 2"), expr(
        "IF(odd = 0 AND seen % 2 = 0, row, NULL)"
    )
    sorted_lines = sort_array(collect_list(struct("block", "row", "value")))
    text = array_join(sorted_lines["value"], "\n").alias("value")
    merged = running_counts.groupBy("file", *record_key).agg(text)
    return (
        lines.where(is_complete)
        .select("file", "value")
        .union(merged.select("file", "value"))
    )


def _encode_csv_field(field: StructField, delimiter: str) -> Column:
    """Encode a CSV field, quoting all strings so that only null is an unquoted empty field."""
    text = col(field.name).cast("string")
    if isinstance(field.dataType, StringType) or delimiter not in ",;|\t":
        quote = lit('"')
        text = concat(quote, replace(text, quote, lit('""')), quote)
    return coalesce(text, lit(""))


def _decode_csv_field(text: Column, field: StructField) -> Column:
    """Decode a field written by ``_encode_csv_field``."""
    unquoted = replace(substring(text, 2, length(text) - 2), lit('""'), lit('"'))
    value = when(text.startswith('"'), unquoted).when(text != "", text)
    return value.cast(field.dataType).alias(field.name)


def export_text_lines(df: DataFrame, column: str, directory: str) -> DataFrame:
    """Write a column as UTF-8 lines to a new directory, and read them back as ``value``.

    Nulls are dropped, and line breaks inside a value become spaces so that it stays one line.
    """
    lines = df.where(col(column).isNotNull()).select(translate(column, "\r\n", "  "))
    lines.write.mode("errorifexists").text(directory)
    return _restore_bom(df.sparkSession.read.text(directory, lineSep="\n"))


def _restore_bom(lines: DataFrame) -> DataFrame:
    """Restore a leading BOM (U+FEFF) stripped by Spark, detected from the file size."""
    meta = col("_metadata")
    lines = lines.select("value", meta.file_name, meta.file_size, meta.file_block_start)
    lines = lines.toDF("value", "file", "size", "block")
    bytes_read = F.sum(octet_length("value") + 1).alias("read")
    bom_files = materialize(
        lines.groupBy("file", "size").agg(bytes_read).where("read < size")
    )
    if bom_files.isEmpty():
        return lines.select("value")
    numbered = lines.withColumn("row", monotonically_increasing_id())
    row_number = F.row_number().over(Window.partitionBy("file", "block").orderBy("row"))
    needs_bom = isnotnull("read") & (col("block") == 0) & (row_number == 1)
    joined = numbered.join(broadcast_if_small(bom_files), "file", "left")
    return joined.select(
        concat_ws("", when(needs_bom, "\ufeff"), "value").alias("value")
    )


def list_versions(spark: SparkSession, directory: str) -> list[str]:
    """Return the paths of the committed versions in a directory, oldest first."""
    names = files.list_names(spark, directory)
    return [f"{directory}/{name}" for name in names if name.startswith("version-")]


def write_version(directory: str, tables: Mapping[str, DataFrame]) -> str:
    """Write several tables as a new version, and return its path.

    The version is committed by an atomic rename once all its tables are written, and earlier
    versions are immutable, so the latest version is complete even if a run is interrupted.
    """
    spark = next(iter(tables.values())).sparkSession
    versions = list_versions(spark, directory)
    next_version = int(versions[-1].rpartition("-")[2]) + 1 if versions else 1
    version_dir = f"{directory}/version-{next_version:06d}"
    with files.staged(spark, version_dir) as staging:
        write_tables(staging, tables)
    return version_dir


def list_date_partitions(
    spark: SparkSession, path: str, date_col: str
) -> list[dt.date]:
    """List the partition dates of a table partitioned by ``date_col``."""
    partitions = (name.partition("=") for name in files.list_names(spark, path))
    return [
        dt.date.fromisoformat(value)
        for column, _, value in partitions
        if column == date_col
    ]


def overwrite_date_partitions(
    df: DataFrame, path: str, date_col: str, sort_by: str
) -> None:
    """Overwrite only the ``date_col`` partitions present in ``df``.

    Each partition is written as one file, which suits pre-aggregated data.
    """
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    writer = (
        df.repartition(num_partitions, date_col)
        .sortWithinPartitions(date_col, sort_by)
        .write
    )
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", partitionBy=date_col
    )


def truncate_date_partitions(
    template_df: DataFrame, path: str, date_col: str, dates: Iterable[dt.date]
) -> None:
    """Replace the given partitions' files with empty ones, using the schema of ``template_df``."""
    spark = template_df.sparkSession
    for partition_dir in (f"{path}/{date_col}={date.isoformat()}" for date in dates):
        for name in files.list_names(spark, partition_dir):
            if name.startswith("part-"):
                with files.temporary_sibling(spark, partition_dir) as staging:
                    template_df.drop(date_col).limit(0).write.parquet(staging)
                    empty_file = f"{staging}/{files.find_data_file(spark, staging)}"
                    files.replace_file(spark, empty_file, f"{partition_dir}/{name}")
