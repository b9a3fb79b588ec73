"""Read incoming text files as lines with their source file, line number and arrival time.

Spark splits a large file across tasks, and a task cannot tell how many lines precede its block.
``number_lines`` therefore counts each block's lines first. It works on a batch or a micro-batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    substring_index,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from tidetable.operators.joins import broadcast_if_small
from tidetable.session import materialize
from tidetable.sources.tables import SOURCE_FILE, Table

_BLOCK_START_COLUMN = "_block_start"
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


def read_file_lines(
    reader: DataFrameReader | DataStreamReader, path: str, table: Table
) -> DataFrame:
    """Read files line by line, with provisional ids that only order lines within a file."""
    lines = reader.text(path, lineSep="\n")
    spark = lines.sparkSession
    meta = col("_metadata")
    if spark.conf.get(_MIN_PARTITIONS_SETTING, None) is None:
        # Both passes must see the same file splits, even if the cluster scales up in between.
        spark.conf.set(_MIN_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    block_base_id = shiftleft(shiftright(meta.file_block_start, 10), 32)
    columns = {
        "line_id": block_base_id + _row_index_in_partition(meta.file_block_start),
        "file_name": meta.file_name,
        "line_no": lit(None).cast("int"),
        "arrived_at": meta.file_modification_time,
        "delivered_at": meta.file_modification_time,
        "line_text": expr(
            r"IF(endswith(value, '\r'), left(value, length(value) - 1), value)"
        ),
        # Each column other than the text corresponds to one level of partition directories.
        SOURCE_FILE: substring_index(meta.file_path, "/", -len(lines.columns)),
        _BLOCK_START_COLUMN: meta.file_block_start,
    }
    names = [*table.columns, SOURCE_FILE, _BLOCK_START_COLUMN]
    return lines.select([columns[name].alias(name) for name in names])


def skip_provisional_ids(lines: DataFrame) -> DataFrame:
    """Null out provisional ids to avoid computing them when ``number_lines`` runs later."""
    return (
        lines.withColumn("line_id", expr("bigint(NULL)"))
        if _BLOCK_START_COLUMN in lines.columns
        else lines
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Assign numbers and ids to lines that are still in read order; stored lines already have them.

    An id is a hash of the file name plus the line number, so it is deterministic across runs and
    directories and increases within a file.
    """
    if _BLOCK_START_COLUMN not in lines.columns:
        return lines
    indexed = skip_provisional_ids(lines).withColumn(
        "_mark", monotonically_increasing_id()
    )
    running_count = F.sum(count("*")).over(
        Window.partitionBy(SOURCE_FILE).orderBy(_BLOCK_START_COLUMN)
    )
    offset = (running_count - F.max("_mark")).alias("_shift")
    block_offsets = indexed.groupBy(SOURCE_FILE, _BLOCK_START_COLUMN).agg(offset)
    line_no = col("_mark") + col("_shift")
    line_id = shiftrightunsigned(xxhash64(SOURCE_FILE), 2) + line_no
    return (
        indexed.join(
            broadcast_if_small(materialize(block_offsets)),
            [SOURCE_FILE, _BLOCK_START_COLUMN],
        )
        .withColumns({"line_id": line_id, "line_no": line_no.cast("int")})
        .select(lines.drop(_BLOCK_START_COLUMN).columns)
    )


def _row_index_in_partition(placeholder_col: Column) -> Column:
    """Index a partition's rows from 0; streams do not support ``monotonically_increasing_id``."""

    @arrow_udf("bigint")
    def index_rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        offset = 0
        for batch in batches:
            yield pa.array(np.arange(offset, offset := offset + len(batch)))

    return index_rows(placeholder_col)
