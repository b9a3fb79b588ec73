"""Null-safe joins, skew-aware joins, semi-join prefilters and as-of joins."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bitwise_not,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    try_subtract,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tidetable.operators.ordered import KeyedOrder
from tidetable.operators.skew import (
    KEY_HASH,
    find_skewed_key_hashes,
    is_key_hash_in,
    hash_keys,
    compute_sample_fraction,
)
from tidetable.session import materialize

MAX_BROADCAST_BYTES = 32 * 2**20
# Approximate maximum number of rows per salt bucket, on each side of a salted join.
LANE_ROWS = 2_000


def size_in_bytes(df: DataFrame) -> int:
    """Estimate size as 8 bytes per row, field and array element, plus string and binary data."""
    field_sizes = (
        _estimate_value_bytes(df[field.name], field.dataType) for field in df.schema
    )
    return df.select(F.sum(sum(field_sizes, lit(8).cast("bigint")))).first()[0] or 0


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast or sort-merge join based on measured size, overriding Spark's estimate."""
    return df.hint("broadcast" if size_in_bytes(df) <= MAX_BROADCAST_BYTES else "merge")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null keys treated as equal, as in ``groupBy``. Supports inner or any left join."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_lookup(
    df: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key.

    A small table is broadcast. For a larger one, only the entries for skewed keys are broadcast,
    to avoid shuffling their rows; the rest use a sort-merge join. Supports inner or any left join.
    """
    return plan_lookup_join(df, table, keys, how, null_safe)(table)


def plan_lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str = "inner",
    null_safe: bool = False,
) -> Callable[[DataFrame], DataFrame]:
    """Plan a ``join_lookup`` once, for reuse with tables of the same keys and size as ``table``."""

    def join(left: DataFrame, right: DataFrame) -> DataFrame:
        return (
            join_null_safe(left, right, keys, how)
            if null_safe
            else left.join(right, keys, how)
        )

    if size_in_bytes(table) <= MAX_BROADCAST_BYTES:
        return lambda lookup: join(df, broadcast(lookup))
    skewed_hashes = find_skewed_key_hashes(df, keys)
    if not skewed_hashes:
        return lambda lookup: join(df, lookup.hint("merge"))
    _require_same_types(df, table, keys)
    is_skewed = is_key_hash_in(keys, skewed_hashes)
    return lambda lookup: join(df.where(~is_skewed), lookup.hint("merge")).unionByName(
        join(df.where(is_skewed), broadcast_if_small(lookup.where(is_skewed)))
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys_df`` on a hash of all the columns in ``keys_df``.

    Hashing lets many more keys fit in a broadcast. There are no false negatives, but hash
    collisions may let a few false positives through.
    """
    _require_same_types(df, keys_df, keys_df.columns)
    key_hash = hash_keys(keys_df.columns)
    hashes = keys_df.select(key_hash)
    can_broadcast = size_in_bytes(hashes) <= MAX_BROADCAST_BYTES
    hashes = (
        broadcast(hashes) if can_broadcast else broadcast_if_small(hashes.distinct())
    )
    return df.select("*", key_hash).join(hashes, KEY_HASH, "left_semi").drop(KEY_HASH)


def join_salted(
    left: DataFrame, right: DataFrame, keys: Sequence[str], lane_rows: int = LANE_ROWS
) -> DataFrame:
    """Inner join on keys that may be skewed on both sides; rows should have unique ids.

    Skewed keys are detected by sampling. Their rows are hashed into salt buckets on each side,
    and each pair of left and right buckets becomes its own join key. Other rows are not replicated.
    """
    _require_same_types(left, right, keys)
    key_hash = hash_keys(keys)
    fraction = compute_sample_fraction(lane_rows)

    def estimate_bucket_count(side: str) -> Column:
        n_buckets = ceil(count_if(col("side") == side) / (fraction * lane_rows))
        return greatest(n_buckets, lit(1)).alias(side)

    skewed_keys = (
        left.select(key_hash, lit("_left").alias("side"))
        .union(right.select(key_hash, lit("_right")))
        .sample(fraction, seed=0)
        .groupBy(KEY_HASH)
        .agg(estimate_bucket_count("_left"), estimate_bucket_count("_right"))
        .where("_left > 1 OR _right > 1")
    )
    if skewed_keys.isEmpty():
        return left.join(right, list(keys))

    # Both sides must see the same bucket counts, even if part of the sample is recomputed.
    skewed_keys = broadcast_if_small(materialize(skewed_keys))
    join_keys = [*keys, "_left", "_right"]
    # Small inputs can fan out to many rows, so AQE must not coalesce partitions by input size.
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        return (
            df.select("*", key_hash)
            .join(skewed_keys, KEY_HASH, "left")
            .fillna(1, [salt_col, other_salt_col])
            .withColumn(salt_col, pmod(xxhash64(*df.columns), salt_col) + 1)
            .withColumn(other_salt_col, explode(sequence(lit(1), other_salt_col)))
            .drop(KEY_HASH)
            .repartition(n_partitions, *join_keys)
        )

    joined = add_salt(left, "_left", "_right").join(
        add_salt(right, "_right", "_left"), join_keys
    )
    return joined.drop("_left", "_right")


def join_as_of(
    probes: DataFrame,
    events: DataFrame,
    *,
    key: str,
    time: str,
    probe_id: str,
    within: int,
) -> DataFrame:
    """Add a ``latest`` struct to each probe: its key's latest event at most ``within`` earlier.

    The struct holds the event's non-key columns, or is null if no event matches. Events at the
    probe's exact time are included, and ties go to the smallest event struct. Null keys and times
    never match. Both sides are unioned into one timeline per key and the latest event is
    forward-filled, so the cost is that of a sort regardless of how many events are near a probe.
    """
    # Bitwise NOT reverses the time order without overflow, so min() picks the latest event.
    payload_cols = [name for name in events.columns if name not in (key, time)]
    event = struct(bitwise_not(time).alias(time), *payload_cols)
    events = events.dropna(subset=[key, time]).select(key, time, event.alias("latest"))

    def build_timeline(events_df: DataFrame) -> DataFrame:
        return probes.withColumn("_is_probe", lit(True)).unionByName(
            events_df.withColumn("_is_probe", lit(False)), allowMissingColumns=True
        )

    order = KeyedOrder(build_timeline(events), [key], [time, "_is_probe", probe_id])
    if order.has_heavy_ties:
        events = events.groupBy(key, time).agg(F.min("latest").alias("latest"))
    latest = col("latest")
    latest_time = bitwise_not(latest[time])
    in_tolerance = try_subtract(time, latest_time) <= within
    return (
        order.running(build_timeline(events), latest=(F.min, latest))
        .where("_is_probe")
        .withColumn("latest", when(in_tolerance, latest.withField(time, latest_time)))
        .drop("_is_probe", "latest_before")
    )


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            lit(8),
        )
    if isinstance(kind, ArrayType):
        total = aggregate(
            value,
            lit(8),
            lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
        )
        return coalesce(total, lit(8))
    if isinstance(kind, StringType | BinaryType):
        return coalesce(octet_length(value), lit(0)) + 8
    return lit(8)


def _require_same_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    """Refuse keys of different types, whose equal values would have different hashes."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if mismatched := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(f"the keys {mismatched} have different types on the two sides")
