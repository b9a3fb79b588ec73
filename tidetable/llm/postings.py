"""Build an inverted index over set prefixes, and search it shard by shard.

Tokens are hash-partitioned into buckets of bounded size. Each batch emits one row of parallel
arrays per bucket, which is much cheaper than a row per posting. Buckets skewed by frequent tokens
are salted by set id (the ``lane`` column), and each pair of salts is searched separately.

In a large corpus, buckets outnumber the postings in a batch, so each row would hold one posting.
In that case a two-stage shuffle first routes postings to intermediate partitions (``relay``), each
covering few enough buckets to pack many postings per row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    size,
)

from tidetable.llm.hash_filter import HashFilter
from tidetable.llm.ragged import RaggedArray, as_lists, as_structs, is_run_start
from tidetable.llm.tasks import to_record_batches, choose_group_count, map_batches
from tidetable.llm.words import mix64

POSTINGS_PER_SALT_SETTING = "spark.tidetable.lanePostings"
POSTINGS_PER_SALT = 400_000
# Maximum bucket count for a single-stage shuffle. Above it, this is the number of relay partitions.
FAN_OUT_SETTING = "spark.tidetable.indexFanOut"
FAN_OUT = 2**14

_SHARD_ROUTING_SCHEMA = "bucket bigint, lane bigint, partner_lanes bigint"
_POSTING_LISTS = ("token", "position", "n_postings")


@dataclass(frozen=True)
class Shard:
    """The postings for one bucket, or for one pair of salts within a bucket.

    Attributes:
        tokens: The token of each posting.
        owners: The index into ``sets`` of each posting's set.
        sizes: The size of each posting's set.
        reaches: The maximum size of a set that can match the posting's set, assuming this token
            is the first one they share. Decreases as the token's position increases.
        sets: The remaining per-set columns, with array columns flattened.
        is_whole: False if the bucket has other salts that no shard compares with this one.
    """

    tokens: np.ndarray
    owners: np.ndarray
    sizes: np.ndarray
    reaches: np.ndarray
    sets: dict[str, np.ndarray]
    is_whole: bool


def search_index(
    entries: DataFrame,
    percent: int,
    search_fn: Callable[[Shard], Iterator[pa.StructArray]],
    schema: str,
    across_lanes: bool = True,
    among: HashFilter | None = None,
) -> DataFrame:
    """Index ``entries``, apply ``search_fn`` to each shard and return the combined results.

    Each entry has a ``set_id``, a ``size`` and its ``prefix`` tokens. The optional ``rest`` column
    is an upper bound on the set's token count from the first prefix token onward. Two entries that
    share a token are co-located in a shard if either has ``is_open`` set; when ``across_lanes`` is
    false, they must also have the same salt. If ``among`` is given, only tokens that pass that
    filter are indexed. All columns must be non-null.
    """

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            search_fn(_unpack(pa.Table.from_batches(batches), percent, across_lanes))
        )

    other_salt = expr(
        "explode(sequence(0L, partner_lanes - 1))" if across_lanes else "lane"
    )
    return (
        _partition_postings(entries, among)
        .withColumn("other", other_salt)
        .withColumns(
            {"lane": least("lane", "other"), "other": greatest("lane", "other")}
        )
        .groupBy("bucket", "lane", "other")
        .applyInArrow(search_shard, schema)
    )


def _partition_postings(entries: DataFrame, among: HashFilter | None) -> DataFrame:
    """Convert entries to packed rows of postings, each routed to a single bucket and salt."""
    spark = entries.sparkSession
    layout = _BucketLayout.measure(entries)
    fan_out = int(spark.conf.get(FAN_OUT_SETTING, str(FAN_OUT)))
    dtypes = dict(entries.dtypes)
    posting_schema = (
        f"token {dtypes.pop('prefix')}, position array<int>, n_postings array<int>"
    )
    packed_schema = ", ".join(
        [posting_schema, *(f"{name} array<{dtype}>" for name, dtype in dtypes.items())]
    )
    array_cols = [name for name, dtype in dtypes.items() if dtype.startswith("array")]
    flat_dtypes = {
        name: dtype if name in array_cols else f"array<{dtype}>"
        for name, dtype in dtypes.items()
    }
    schema = ", ".join(
        [
            _SHARD_ROUTING_SCHEMA,
            posting_schema,
            *(f"{name} {dtype}" for name, dtype in flat_dtypes.items()),
        ]
    )
    extract_postings = partial(_Postings.of_entries, among=among)

    def pack_by_salt(postings: _Postings) -> Iterator[pa.StructArray]:
        bucket, salt, num_partner_salts = postings.places(layout)
        routing_cols = {
            "bucket": bucket,
            "lane": salt,
            "partner_lanes": num_partner_salts,
        }
        yield postings.pack(bucket << 32 | salt, routing_cols, concatenated=array_cols)

    def pack_by_relay(batch: pa.RecordBatch) -> Iterator[pa.StructArray]:
        postings = extract_postings(batch)
        bucket, salt, _ = postings.places(layout)
        relay = (bucket + salt) % fan_out
        yield postings.pack(relay, {"relay": relay})

    if layout.buckets <= fan_out:
        return map_batches(
            entries, lambda batch: pack_by_salt(extract_postings(batch)), schema
        )
    relayed = map_batches(entries, pack_by_relay, f"relay bigint, {packed_schema}")
    relayed = relayed.repartition("relay").sortWithinPartitions("relay")
    return map_batches(
        relayed, lambda batch: pack_by_salt(_Postings.of_packed(batch)), schema
    )


@dataclass(frozen=True)
class _BucketLayout:
    """The bucket count, plus the skewed buckets and their salt counts for open and closed sets."""

    buckets: int
    overfull: np.ndarray
    open_lanes: np.ndarray
    closed_lanes: np.ndarray

    @classmethod
    def measure(cls, entries: DataFrame) -> _BucketLayout:
        spark = entries.sparkSession
        max_postings = int(
            spark.conf.get(POSTINGS_PER_SALT_SETTING, str(POSTINGS_PER_SALT))
        )
        total_postings = entries.select(F.sum(size("prefix"))).first()[0] or 0
        num_buckets = choose_group_count(
            spark, math.ceil(2 * total_postings / max_postings)
        )
        skewed_buckets = (
            entries.select("is_open", explode("prefix").alias("token"))
            .groupBy(pmod("token", lit(num_buckets)).alias("bucket"))
            .agg(count_if("is_open").alias("open"), count("*").alias("total"))
            .where(col("total") > max_postings)
            .selectExpr(
                "bucket",
                f"open DIV {max_postings} + 1",
                f"(total - open) DIV {max_postings} + 1",
            )
        )
        return cls(
            num_buckets,
            *np.array([*sorted(skewed_buckets.collect()), (num_buckets, 1, 1)]).T,
        )

    def place(
        self, tokens: np.ndarray, set_ids: np.ndarray, is_open: np.ndarray
    ) -> tuple:
        """Return each posting's bucket, salt and the number of salts (from 0) to compare it with."""
        buckets = tokens.astype(np.int64) % self.buckets
        salts = np.zeros_like(buckets)
        num_partner_salts = np.ones_like(buckets)
        layout_indices = self.overfull.searchsorted(buckets)
        skewed = np.flatnonzero(self.overfull[layout_indices] == buckets)
        num_open = self.open_lanes[layout_indices[skewed]]
        num_closed = self.closed_lanes[layout_indices[skewed]]
        hashes = mix64(set_ids[skewed].view(np.uint64)).view(np.int64)
        salts[skewed] = np.where(
            is_open[skewed], hashes % num_open, num_open + hashes % num_closed
        )
        num_partner_salts[skewed] = np.where(
            is_open[skewed], num_open + num_closed, num_open
        )
        return buckets, salts, num_partner_salts


@dataclass(frozen=True)
class _Postings:
    """Postings ordered by set, as parallel arrays of token, row index into ``sets`` and position."""

    tokens: np.ndarray
    owners: np.ndarray
    positions: np.ndarray
    sets: pa.RecordBatch

    @classmethod
    def of_entries(cls, batch: pa.RecordBatch, among: HashFilter | None) -> _Postings:
        prefixes = RaggedArray.of_lists(batch["prefix"])
        columns = [
            prefixes.values,
            prefixes.owners(),
            prefixes.positions().astype(np.int32),
        ]
        if among is not None:
            mask = among.may_hold(prefixes.values)
            columns = [column[mask] for column in columns]
        return cls(*columns, batch.drop_columns("prefix"))

    @classmethod
    def of_packed(cls, batch: pa.RecordBatch) -> _Postings:
        sets = {
            name: batch[name].flatten()
            for name in batch.drop_columns("relay").column_names
        }
        tokens, positions, counts = (
            sets.pop(name).to_numpy() for name in _POSTING_LISTS
        )
        set_indices = np.repeat(np.arange(len(counts)), counts)
        return cls(tokens, set_indices, positions, pa.record_batch(sets))

    def places(self, layout: _BucketLayout) -> tuple:
        set_cols = (
            self.sets[name].to_numpy(False)[self.owners]
            for name in ("set_id", "is_open")
        )
        return layout.place(self.tokens, *set_cols)

    def pack(
        self,
        partition_keys: np.ndarray,
        routing_cols: dict[str, np.ndarray],
        concatenated: Sequence[str] = (),
    ) -> pa.StructArray:
        """Build one row per partition key, with routing columns first and each set stored once."""
        order = np.argsort(partition_keys, kind="stable")
        partition_keys = partition_keys[order]
        set_indices = self.owners[order]
        set_starts = np.flatnonzero(is_run_start(partition_keys, set_indices))
        row_starts = np.flatnonzero(is_run_start(partition_keys))
        posting_offsets = np.append(row_starts, len(order))
        set_offsets = set_starts.searchsorted(posting_offsets)
        sets = self.sets.take(set_indices[set_starts])
        columns = {}
        for name, values in zip(sets.column_names, sets.columns, strict=True):
            if name in concatenated:
                columns[name] = as_lists(
                    values.values, values.offsets.to_numpy()[set_offsets]
                )
            else:
                columns[name] = as_lists(values, set_offsets)
        return as_structs(
            **{
                name: values[order[row_starts]] for name, values in routing_cols.items()
            },
            token=RaggedArray(self.tokens[order], posting_offsets),
            position=RaggedArray(self.positions[order], posting_offsets),
            n_postings=RaggedArray(
                np.diff(set_starts, append=len(order)).astype(np.int32), set_offsets
            ),
            **columns,
        )


def _unpack(table: pa.Table, percent: int, across_lanes: bool) -> Shard:
    list_cols = [field.name for field in table.schema if pa.types.is_list(field.type)]
    sets = {
        name: table[name].combine_chunks().flatten().to_numpy(False)
        for name in list_cols
    }
    tokens, positions, n_postings = (sets.pop(name) for name in _POSTING_LISTS)
    set_indices = np.repeat(np.arange(len(n_postings)), n_postings)
    sizes = sets["size"][set_indices].astype(np.int64)
    remaining_sizes = (
        sets["rest"][set_indices].astype(np.int64) if "rest" in sets else sizes
    )
    max_match_sizes = (remaining_sizes - positions) * (100 + percent) // percent - sizes
    is_complete = across_lanes or table["partner_lanes"][0].as_py() == 1
    return Shard(tokens, set_indices, sizes, max_match_sizes, sets, is_complete)
