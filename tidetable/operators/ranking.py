"""Top-N, rank and median operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tidetable.operators.joins import join_lookup
from tidetable.operators.ordered import KeyedOrder
from tidetable.session import materialize


def top_n_rows(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the first ``n`` rows in the given order, numbered from 1 in ``row_no``.

    Each task keeps only its local top ``n`` rows, which avoids a full sort.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias("row_no"), "*")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank: str,
) -> DataFrame:
    """Keep the first ``n`` rows of each group, numbered from 1 in the column named by ``rank``.

    Spark also applies the limit before the shuffle (``WindowGroupLimit``), so each task shuffles
    at most ``n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank, row_number).where(col(rank) <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row of each group; each task shuffles at most one row per group."""
    return top_per_group(df, keys, order_by, 1, rank="_place").drop("_place")


def value_distribution(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute cumulative counts of each group's distinct values, for ranks and medians.

    Columns: the keys, the value, ``rows_below``, ``rows_up_to`` (below or equal), ``group_rows``
    and ``group_mean``. Equal values are counted before the shuffle, so only distinct values are
    sorted. ``value_col`` must not contain nulls.
    """
    counts = materialize(
        df.groupBy(*keys, value_col).agg(count("*").alias("rows_equal"))
    )
    freq = col("rows_equal")
    group_stats = counts.groupBy(*keys).agg(
        F.sum(freq).alias("group_rows"),
        (F.sum(col(value_col).cast("double") * freq) / F.sum(freq)).alias("group_mean"),
    )
    counts_with_stats = join_lookup(counts, group_stats, list(keys), null_safe=True)
    return (
        KeyedOrder(counts, keys, [value_col])
        .running(counts_with_stats, rows_up_to=(F.sum, freq))
        .withColumn("rows_below", col("rows_up_to") - freq)
        .drop("rows_equal", "rows_up_to_before")
    )


def is_lower_median() -> Column:
    """Return whether a ``value_distribution`` row holds the lower median of its group."""
    size = col("group_rows")
    return (2 * col("rows_below") < size) & (size <= 2 * col("rows_up_to"))


def descending_rank() -> Column:
    """Rank a ``value_distribution`` in descending order; ties share a rank and leave a gap."""
    return col("group_rows") - col("rows_up_to") + 1
