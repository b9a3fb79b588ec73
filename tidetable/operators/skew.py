"""Data skew helpers: choose how many rows per key a task handles, and detect keys with more.

Keys are identified by their hash, so the list of skewed keys has a bounded size.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

KEY_HASH = "_key_hash"

MIN_SLICE_ROWS_SETTING = "spark.tidetable.minSliceRows"
MIN_ROWS_PER_SLICE = 25_000
MAX_ROWS_PER_SLICE = 4_000_000
# Slices are hash-partitioned across tasks, so each task needs several to balance the load.
SLICES_PER_TASK = 8
SAMPLES_PER_SLICE = 16
# Skewed keys and slice boundaries are embedded in the query plan. Past this cap, slices get larger.
MAX_SLICES = 50_000


def hash_keys(keys: Sequence[str]) -> Column:
    """Hash the key columns; if ``keys`` is empty, all rows get the same hash."""
    return expr(f"{_hash_sql(keys)} AS {KEY_HASH}")


def is_key_hash_in(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    """Return whether a row's key hash is in ``hashes``."""
    return expr(f"{_hash_sql(keys)} IN ({', '.join(f'{value}L' for value in hashes)})")


def compute_slice_size(df: DataFrame, row_count: int | None = None) -> int | None:
    """Return the number of rows per slice, or None if a single task can handle all rows.

    Counts ``df`` unless ``row_count`` provides an estimate.
    """
    total = df.count() if row_count is None else row_count
    conf = df.sparkSession.conf
    min_size = int(conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_ROWS_PER_SLICE)))
    if total <= SLICES_PER_TASK * min_size:
        return None
    target_size = total // (
        SLICES_PER_TASK * int(conf.get("spark.sql.shuffle.partitions"))
    )
    return max(min_size, min(target_size, MAX_ROWS_PER_SLICE), 2 * total // MAX_SLICES)


def compute_sample_fraction(slice_size: int) -> float:
    """Return the sampling fraction needed to reliably detect a slice of ``slice_size`` rows."""
    return min(1.0, SAMPLES_PER_SLICE / slice_size)


def find_skewed_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of keys with more rows than fit in a slice, estimated from a sample."""
    slice_size = compute_slice_size(df)
    if slice_size is None:
        return []
    fraction = compute_sample_fraction(slice_size)
    counts = (
        df.select(hash_keys(keys)).sample(fraction, seed=0).groupBy(KEY_HASH).count()
    )
    skewed_keys = counts.where(col("count") > fraction * slice_size).limit(MAX_SLICES)
    return [key_hash for key_hash, _ in skewed_keys.collect()]


def _hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(['0', *keys])})"
