"""Run NumPy code inside Spark tasks, on text batches small enough to fit in the CPU cache."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from tidetable.llm.ragged import RaggedArray, split_by_weight

PORTION_BYTES = 2**19
# Spark caps Arrow batches by row count and only loosely by bytes, which only suits short rows.
BATCH_BYTES = 8 * 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Per-row overhead added to each text's size, so that batches of empty texts are also bounded.
_ROW_BYTES = 256
# Groups are hash-partitioned across tasks, so several per task are needed to balance the load.
_GROUPS_PER_TASK = 4


def iter_text_batches(
    texts: pa.Array, target_bytes: int = PORTION_BYTES
) -> Iterator[tuple[slice, RaggedArray]]:
    """Yield the row slice and bytes of consecutive whole texts, about ``target_bytes`` at a time."""
    text_bytes = RaggedArray.of_texts(texts)
    for row_slice in split_by_weight(text_bytes.sizes + _ROW_BYTES, target_bytes):
        yield row_slice, text_bytes[row_slice]


def map_text_column(
    docs: DataFrame,
    func: Callable[[RaggedArray], pa.Array],
    return_type: str,
    target_bytes: int = PORTION_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF that returns one value per row."""
    _limit_batch_bytes(docs.sparkSession)

    @arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        result = pa.concat_arrays(
            [func(batch) for _, batch in iter_text_batches(texts, target_bytes)]
        )
        release_memory()
        return result

    # Mark the UDF nondeterministic so the optimizer does not copy it into filters on its result.
    return text_udf.asNondeterministic()(col("text").cast("string"))


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[pa.StructArray]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each Arrow batch of ``df`` and return the rows it yields."""
    return map_tasks(
        df,
        lambda batches: (result for batch in batches for result in func(batch)),
        schema,
    )


def map_tasks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.StructArray]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batch iterator and return the rows it yields."""
    _limit_batch_bytes(df.sparkSession)
    return df.mapInArrow(lambda batches: to_record_batches(func(batches)), schema)


def to_record_batches(results: Iterator[pa.StructArray]) -> Iterator[pa.RecordBatch]:
    """Yield results as Arrow record batches, then release the memory used to compute them."""
    yield from map(pa.RecordBatch.from_struct_array, results)
    release_memory()


def release_memory() -> None:
    """Return freed array memory to the operating system.

    Spark reuses Python workers, and the Arrow and NumPy allocators retain freed memory. Without
    this, a worker would stay at its peak memory usage through all later stages.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_group_count(spark: SparkSession, needed: int) -> int:
    """Return the group count ``needed`` to fit in memory, but at least several groups per task."""
    return max(needed, _GROUPS_PER_TASK * get_shuffle_partitions(spark))


def _limit_batch_bytes(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
