"""Parquet tables that a stream maintains from ``foreachBatch``.

After a failure Spark replays the last micro-batch under the same id. Writes to these tables are
idempotent: each batch's rows go to a directory named by the id, which is committed by an atomic
rename, and a batch whose directory exists is not written again.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, isnull, lit
from pyspark.sql.types import StructType

from tidetable import files
from tidetable.operators.joins import join_null_safe, prefilter_by_keys
from tidetable.operators.ranking import first_per_group
from tidetable.session import cached

# Stores a keyed table's schema and keys for readers.
_METADATA_FILE = "_table.json"
# Marker directory that identifies an append table even while it is empty.
_APPEND_MARKER = "_by_batch"

# Flags a row that supersedes one appended by an earlier batch.
IS_REVISION = "is_revision"

_BUCKET, _BUCKETS = "_bucket", 2**20
# A lookup reads at least one Parquet page per file and bucket, so pages are kept small.
_PAGE_ROWS = 2_000
# With more buckets than this, a pushed-down filter matches nearly every page.
_MAX_PUSHDOWN_BUCKETS = 2_000


class AppendTable:
    """An append-only table with exactly-once writes per micro-batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: str = "parquet",
    ):
        self._spark = spark
        self._path = path
        self._format = file_format
        self._schema = schema.toNullable()
        files.make_folder(spark, f"{path}/{_APPEND_MARKER}")

    @staticmethod
    def is_at(spark: SparkSession, path: str) -> bool:
        """Return whether an append table exists at ``path``."""
        return not files.is_file(spark, path) and files.exists(
            spark, f"{path}/{_APPEND_MARKER}"
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch's rows, unless an earlier attempt already committed them."""
        batch_dir = f"{self._path}/batch={batch_id}"
        _write_if_absent(
            self._spark, df.to(self._schema), batch_dir, format=self._format
        )

    def batch_ids(self) -> list[int]:
        """List the ids of the committed batches."""
        return _list_batch_ids(self._spark, self._path)

    def read(self) -> DataFrame:
        """Return the rows of all batches."""
        return self._load(self._path).drop("batch")

    def read_batch(self, batch_id: int) -> DataFrame:
        """Return the rows appended by one batch."""
        return self._load(f"{self._path}/batch={batch_id}")

    def read_revised(self, keys: Sequence[str]) -> DataFrame:
        """Read the table, with each key's latest ``is_revision`` row superseding earlier rows."""
        df = self._load(self._path)
        if len(self.batch_ids()) > 1:
            revisions = first_per_group(df.where(IS_REVISION), keys, [desc("batch")])
            originals = df.where(f"NOT {IS_REVISION}")
            unrevised = join_null_safe(
                originals, revisions.select(*keys), keys, "left_anti"
            )
            df = unrevised.union(revisions)
        return df.drop("batch", IS_REVISION)

    def _load(self, path: str) -> DataFrame:
        return self._spark.read.load(path, self._format, self._schema)


class SnapshotTable:
    """A small table that each micro-batch fully replaces to carry state to the next batch."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._path = path
        self._schema = schema.toNullable()
        self._written_here: list[str] = []

    def read(self, before: float = math.inf) -> DataFrame:
        """Return the latest snapshot, optionally the latest before a given batch."""
        prior_ids = [
            batch
            for batch in _list_batch_ids(self._spark, self._path)
            if batch < before
        ]
        reader = self._spark.read.schema(self._schema)
        if not prior_ids:
            return reader.parquet().limit(0)
        return reader.parquet(f"{self._path}/batch={max(prior_ids)}")

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Write a new snapshot, retaining the previous one in case the batch is replayed."""
        batch_dir = f"{self._path}/batch={batch_id}"
        if _write_if_absent(self._spark, df.to(self._schema), batch_dir):
            self._written_here.append(batch_dir)
        if len(self._written_here) > 2:
            files.remove_created_path(self._spark, self._written_here.pop(0))


class KeyedTable:
    """A merge-on-read table with one row per key, which micro-batches upsert and delete.

    A batch writes only the rows that it changes, and readers take the latest row per key. The
    directories of every 8, 64, 512, ... batches are compacted into one, so a reader opens few
    directories and write amplification stays low.

    Rows are sorted by a hash bucket of ``lookup_by``, by default all keys, so that Parquet
    statistics let a lookup skip the files and pages of other buckets. A table without lookup
    columns is sorted by its first key. ``partition_by`` must be key columns.
    """

    MERGE_FACTOR = 8

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        lookup_by: Sequence[str] | None = None,
    ):
        if not set(partition_by) <= set(keys):
            raise ValueError("a keyed table can only be partitioned by key columns")
        self.keys = list(keys)
        self.values = [name for name in schema.names if name not in keys]
        self.schema = schema
        self._spark = spark
        self._path = path
        self._partition_by = list(partition_by)
        self._lookup_by = list(keys if lookup_by is None else lookup_by)
        self._stored_order = [*partition_by, _BUCKET if self._lookup_by else keys[0]]
        self._written_here: set[range] = set()
        if not self.is_at(spark, path):
            layout = {
                "keys": keys,
                "partition_by": partition_by,
                "lookup_by": self._lookup_by,
            }
            metadata = {"schema": schema.jsonValue(), **layout}
            files.write_text_atomic(
                spark, f"{path}/{_METADATA_FILE}", json.dumps(metadata)
            )

    @staticmethod
    def is_at(spark: SparkSession, path: str) -> bool:
        """Return whether a keyed table exists at ``path``."""
        return not files.is_file(spark, path) and files.exists(
            spark, f"{path}/{_METADATA_FILE}"
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> KeyedTable:
        """Open the existing table at ``path``."""
        metadata = json.loads(files.read_text(spark, f"{path}/{_METADATA_FILE}"))
        return cls(spark, path, StructType.fromJson(metadata.pop("schema")), **metadata)

    def has_batches(self, before: float = math.inf) -> bool:
        """Return whether any batch has been committed, optionally before a given batch."""
        return bool(self._spans(before))

    def read(self, before: float = math.inf) -> DataFrame:
        """Return the current rows, or the rows as they were before a given batch."""
        batch_ranges = self._spans(before)
        return self._present(self._newest(self._scan(batch_ranges), batch_ranges))

    def lookup(self, keys_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows for the keys in ``keys_df`` as they were before ``batch_id``.

        ``keys_df`` contains the partition and lookup columns, used to prune files and pages,
        and optionally other keys. The result may include a few rows with non-matching keys.
        """
        batch_ranges = self._spans(before=batch_id)
        changes = self._scan(batch_ranges)
        if batch_ranges:
            for name in self._partition_by:
                values = [
                    value for (value,) in keys_df.select(name).distinct().collect()
                ]
                predicate = col(name).isin(values) | (
                    isnull(name) & lit(None in values)
                )
                changes = changes.where(predicate)
            buckets = (
                keys_df.select(self._bucket())
                .distinct()
                .head(_MAX_PUSHDOWN_BUCKETS + 1)
            )
            if len(buckets) <= _MAX_PUSHDOWN_BUCKETS:
                in_list = ", ".join(str(bucket) for (bucket,) in buckets) or "-1"
                changes = changes.where(f"{_BUCKET} IN ({in_list})")
            changes = prefilter_by_keys(changes, keys_df)
        return self._present(self._newest(changes, batch_ranges))

    @contextmanager
    def stored_for(self, df: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield the ``lookup`` result for ``df``, caching both within the context."""
        if not self.has_batches(before=batch_id):
            yield self.read(before=batch_id)
            return
        keys_df = df.select(*dict.fromkeys([*self._lookup_by, *self._partition_by]))
        with cached(df), cached(self.lookup(keys_df, batch_id)) as existing_df:
            yield existing_df

    def upsert(
        self, df: DataFrame, batch_id: int, remove_if: Column | None = None
    ) -> None:
        """Upsert a batch's changed rows, one per key, deleting those that match ``remove_if``."""
        self.merge_before(batch_id)
        flagged = df.withColumn(
            "_removed", lit(False) if remove_if is None else remove_if
        )
        changes = flagged.to(self._stored_schema()).withColumn(_BUCKET, self._bucket())
        self._write(changes, range(batch_id, batch_id + 1))

    def _bucket(self) -> Column:
        return expr(
            f"int(pmod(xxhash64({', '.join(['0', *self._lookup_by])}), {_BUCKETS}))"
        )

    def _stored_schema(self) -> StructType:
        return self.schema.toNullable().add("_removed", "boolean")

    def _folder(self, batch_range: range) -> str:
        return f"{self._path}/batches={batch_range[0]:012d}-{batch_range[-1]:012d}"

    def _spans(self, before: float = math.inf) -> list[range]:
        """List the batch ranges of the active directories: those not superseded by compaction."""
        all_ranges = []
        for name in files.list_names(self._spark, self._path):
            if name.startswith("batches="):
                first, last = name.removeprefix("batches=").split("-")
                all_ranges.append(range(int(first), int(last) + 1))
        active: list[range] = []
        for batch_range in sorted(all_ranges, key=lambda r: (r.start, -r.stop)):
            if batch_range.stop <= before and not (
                active and batch_range.start in active[-1]
            ):
                active.append(batch_range)
        return active

    def _scan(self, ranges: list[range]) -> DataFrame:
        schema = self._stored_schema().add(_BUCKET, "integer").add("batches", "string")
        reader = self._spark.read.schema(schema).option("basePath", self._path)
        return (
            reader.parquet(*map(self._folder, ranges))
            if ranges
            else reader.parquet().limit(0)
        )

    def _newest(self, changes: DataFrame, ranges: list[range]) -> DataFrame:
        if len(ranges) < 2:
            return changes
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("batches"))
        )
        return changes.withColumn("_age", row_number).where("_age = 1").drop("_age")

    def _present(self, changes: DataFrame) -> DataFrame:
        return changes.where("NOT _removed").select(self.schema.names)

    def _write(self, changes: DataFrame, batch_range: range) -> None:
        options = {
            "partitionBy": self._partition_by,
            "parquet.page.row.count.limit": _PAGE_ROWS,
        }
        sorted_df = changes.sortWithinPartitions(*self._stored_order)
        if _write_if_absent(
            self._spark, sorted_df, self._folder(batch_range), **options
        ):
            self._written_here.add(batch_range)

    def merge_before(self, batch_id: int) -> None:
        """Compact the largest aligned range of batches completed since the last write.

        ``upsert`` compacts if needed; call this earlier to compact before a batch's rows are ready.
        """
        active = self._spans(before=batch_id)
        if not active:
            return
        last_id, width = active[-1][-1], 1
        while (
            last_id // (next_width := width * self.MERGE_FACTOR)
            < batch_id // next_width
        ):
            width = next_width
        target_range = range(
            last_id - last_id % width, last_id - last_id % width + width
        )
        source_ranges = [
            batch_range for batch_range in active if batch_range.start in target_range
        ]
        if len(source_ranges) < 2:
            return
        # Readers of directories superseded by the previous compaction have had time to finish.
        for batch_range in self._written_here.difference(self._spans()):
            files.remove_created_path(self._spark, self._folder(batch_range))
            self._written_here.remove(batch_range)
        compacted = self._newest(self._scan(source_ranges), source_ranges).drop(
            "batches"
        )
        if target_range.start == 0:
            compacted = compacted.where("NOT _removed")
        self._write(compacted.repartitionByRange(*self._stored_order), target_range)


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Read any job output table. Append tables with revisions keep their ``batch`` column."""
    if KeyedTable.is_at(spark, path):
        return KeyedTable.open(spark, path).read()
    df = spark.read.parquet(path)
    is_plain_append = AppendTable.is_at(spark, path) and IS_REVISION not in df.columns
    return df.drop("batch") if is_plain_append else df


def _list_batch_ids(spark: SparkSession, path: str) -> list[int]:
    names = files.list_names(spark, path)
    return [
        int(name.removeprefix("batch=")) for name in names if name.startswith("batch=")
    ]


def _write_if_absent(
    spark: SparkSession, df: DataFrame, batch_dir: str, **options: object
) -> bool:
    """Write a batch directory unless it exists, and return whether this call created it."""
    if files.exists(spark, batch_dir):
        # Still evaluate the batch, because stateful operators commit their state only when run.
        df.write.format("noop").mode("append").save()
        return False
    with files.staged(spark, batch_dir) as staging:
        df.write.format("parquet").save(staging, **options)
    return True
