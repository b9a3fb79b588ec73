"""An incremental suffix array built with the logarithmic method (Bentley and Saxe, 1980).

Each level is a sparse suffix array over one or more batches: a table of their anchored suffixes,
bucketed and sorted by head (a fixed-length prefix). All levels share the same bucketing, so Spark
can sort-merge join or compact two levels without a shuffle. Levels with equal batch counts are
compacted, so the number of levels and the rewrites per suffix are both about log2(batches).
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lag, lead, xxhash64

from tidetable import files
from tidetable.llm.documents import working_tables
from tidetable.llm.ragged import RaggedArray, as_structs
from tidetable.llm.suffixes import HEAD_BYTES, find_anchors
from tidetable.llm.tasks import map_batches, get_shuffle_partitions

MIN_BYTES = 200

# ``has_twin``: the head is a known duplicate. ``is_leader``: this suffix represents its head.
_SUFFIXES_SCHEMA = (
    "head binary, doc_hash bigint, offset int, has_twin boolean, is_leader boolean"
)
_MATCHES_SCHEMA = "head_hash bigint, doc_hash bigint, offset int"


class Level(NamedTuple):
    """A level's directory name and batch count."""

    name: str
    batches: int


def doc_hash() -> Column:
    """Return the hash that identifies a document in the index."""
    return xxhash64(col("doc_id").cast("bigint"), "text").alias("doc_hash")


class SuffixIndex:
    """A suffix index persisted in a directory. An existing index keeps its saved settings.

    ``min_bytes`` is the minimum duplicate length. ``buckets`` defaults to the session's number of
    shuffle partitions and should be chosen for the eventual size of the corpus.
    """

    def __init__(
        self,
        spark: SparkSession,
        index_dir: str,
        min_bytes: int = MIN_BYTES,
        buckets: int = 0,
    ):
        if min_bytes < HEAD_BYTES:
            raise ValueError(f"repeats must be at least {HEAD_BYTES} bytes long")
        self._spark, self._folder = spark, index_dir
        self._written_here: set[Level] = set()
        state = {
            "min_bytes": min_bytes,
            "buckets": buckets or get_shuffle_partitions(spark),
            "levels": [],
        }
        if manifests := [
            name
            for name in files.list_names(spark, index_dir)
            if name.endswith(".json")
        ]:
            state = json.loads(files.read_text(spark, f"{index_dir}/{manifests[-1]}"))
        self.min_bytes = state["min_bytes"]
        self._buckets = state["buckets"]
        self.levels = [Level(*level) for level in state["levels"]]
        self._version = len(manifests)

    def add(self, docs: DataFrame) -> None:
        """Index a batch and record its matches within the batch and against all earlier batches.

        Compaction is deferred to the start of the next call, so the final batch triggers none.
        """
        self._merge_equal_levels()
        level = self._new_level(batches=1)
        with working_tables(self._spark, "suffixes") as store, ExitStack() as stack:
            extract_suffixes = partial(_extract_anchored_suffixes, self.min_bytes)
            suffixes = store(
                map_batches(
                    docs.select(doc_hash(), "text"), extract_suffixes, _SUFFIXES_SCHEMA
                )
            )
            # Only one suffix per head and Arrow batch is shuffled, however common the head is.
            self._write(level, self._sort(suffixes.where("is_leader")))

            new_df = self._spark.table(stack.enter_context(self._table(level)))
            match_dfs = [suffixes.where("NOT is_leader"), new_df.where("has_twin")]
            for older in self.levels:
                old_df = self._spark.table(stack.enter_context(self._table(older)))
                match_dfs.append(_merge_scan(new_df, old_df))
            columns = [xxhash64("head").alias("head_hash"), "doc_hash", "offset"]
            matches = reduce(DataFrame.union, (df.select(columns) for df in match_dfs))
            matches.hint("rebalance").write.mode("append").parquet(
                f"{self._folder}/matches"
            )
        self._commit([*self.levels, level])

    def matches(self) -> DataFrame:
        """Return suffixes that share a head with another indexed suffix; rows may be duplicated."""
        files.make_folder(self._spark, f"{self._folder}/matches")
        return self._spark.read.schema(_MATCHES_SCHEMA).parquet(
            f"{self._folder}/matches"
        )

    def _sort(self, suffixes: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy("head").orderBy("doc_hash", "offset")
        is_leader, is_last = (
            isnull(func("offset").over(window_spec)) for func in (lag, lead)
        )
        return suffixes.repartition(self._buckets, "head").withColumns(
            {
                "has_twin": col("has_twin") | ~(is_leader & is_last),
                "is_leader": is_leader,
            }
        )

    def _merge_equal_levels(self) -> None:
        while (
            len(self.levels) > 1 and self.levels[-2].batches == self.levels[-1].batches
        ):
            *other_levels, older, newer = self.levels
            merged = self._new_level(older.batches + newer.batches)
            with self._table(older) as older_table, self._table(newer) as newer_table:
                union_df = (
                    self._spark.table(older_table)
                    .union(self._spark.table(newer_table))
                    .where("is_leader")
                )
                # Duplicate heads are already recorded as matches, so keep one suffix per head.
                row_number = F.row_number().over(
                    Window.partitionBy("head").orderBy("doc_hash")
                )
                self._write(
                    merged,
                    union_df.withColumn("is_leader", row_number == 1).where(
                        "is_leader"
                    ),
                )
            self._commit([*other_levels, merged])
            for level in self._written_here.intersection([older, newer]):
                files.remove_created_path(self._spark, f"{self._folder}/{level.name}")

    def _new_level(self, batches: int) -> Level:
        return Level(f"level-of-{batches}-{uuid.uuid4().hex}", batches)

    def _write(self, level: Level, suffixes: DataFrame) -> None:
        with self._table(level) as table_name:
            suffixes.write.insertInto(table_name)
        self._written_here.add(level)

    def _commit(self, levels: list[Level]) -> None:
        """Atomically write a new manifest; a failure before this leaves the active levels as is."""
        state = {
            "min_bytes": self.min_bytes,
            "buckets": self._buckets,
            "levels": levels,
        }
        manifest_path = f"{self._folder}/levels-{self._version:09d}.json"
        files.write_text_atomic(self._spark, manifest_path, json.dumps(state))
        self.levels, self._version = levels, self._version + 1

    @contextmanager
    def _table(self, level: Level) -> Iterator[str]:
        """Temporarily register a level in the catalog, Spark's only source of bucketing metadata."""
        table_name = f"tidetable_suffixes_{uuid.uuid4().hex}"
        path = f"{self._folder}/{level.name}"
        files.make_folder(self._spark, path)
        location = (
            files.qualify_path(self._spark, path)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        self._spark.sql(
            f"CREATE TABLE {table_name} ({_SUFFIXES_SCHEMA}) USING parquet "
            "OPTIONS ('parquet.enable.dictionary' = 'false') "
            f"CLUSTERED BY (head) SORTED BY (head) INTO {self._buckets} BUCKETS "
            f"LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")


def _extract_anchored_suffixes(
    min_bytes: int, batch: pa.RecordBatch
) -> Iterator[pa.StructArray]:
    texts = RaggedArray.of_texts(batch["text"])
    anchors = find_anchors(texts, min_bytes)
    row_indices = anchors.owners()
    heads = texts.cut(anchors.values, np.full(len(row_indices), HEAD_BYTES)).to_binary()
    head_ids = heads.dictionary_encode().indices.to_numpy()
    # IDs are assigned in order of appearance, so a first occurrence raises the running maximum.
    is_leader = np.diff(np.maximum.accumulate(head_ids), prepend=-1) > 0
    yield as_structs(
        head=heads,
        doc_hash=batch["doc_hash"].take(row_indices),
        offset=(anchors.values - texts.bounds[row_indices]).astype(np.int32),
        has_twin=np.bincount(head_ids)[head_ids] > 1,
        is_leader=is_leader,
    )


def _merge_scan(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    """Join two levels' leaders (one per head) and return the matching suffixes from both sides."""
    new_df = new_df.where("is_leader").alias("new")
    old_df = old_df.where("is_leader").alias("old")
    return new_df.join(old_df.hint("merge"), "head").selectExpr(
        "head",
        "stack(2, new.doc_hash, new.offset, old.doc_hash, old.offset) AS (doc_hash, offset)",
    )
