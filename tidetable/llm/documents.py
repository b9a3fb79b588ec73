"""Define document keys, join results back to documents, and manage intermediate tables."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, xxhash64

from tidetable import files
from tidetable.llm.key_filter import KeyFilter
from tidetable.operators import joins
from tidetable.session import materialize, new_temp_path

# Ids may be null or duplicated, so documents are keyed by id and text hash.
DOC_KEY = ["doc_id", "text_hash"]

# For sessions we create. Every step writes a table, so its shuffle files can be deleted immediately.
CORPUS_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

Store = Callable[[DataFrame], DataFrame]
"""Writes a DataFrame to a table and returns a DataFrame that reads from it."""


def doc_key() -> list[Column]:
    """Return the ``DOC_KEY`` columns of a document."""
    return [col("doc_id").cast("bigint"), xxhash64("text").alias("text_hash")]


def join_results(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join documents to materialized results, which have one row per ``DOC_KEY``.

    Results that are small enough are broadcast to avoid shuffling the documents. Otherwise,
    only the documents that a ``KeyFilter`` cannot rule out are shuffled.
    """
    value_fields = [field for field in results.schema if field.name not in DOC_KEY]
    docs = docs.drop(*(field.name for field in value_fields))
    join_condition = expr(
        "doc.doc_id <=> result.doc_id AND xxhash64(doc.text) = result.text_hash"
    )

    def join_with_hint(df: DataFrame, strategy: str) -> DataFrame:
        joined = df.alias("doc").join(
            results.hint(strategy).alias("result"), join_condition, how
        )
        return joined.select(
            "doc.*", *(f"result.{field.name}" for field in value_fields)
        )

    if joins.size_in_bytes(results) <= joins.MAX_BROADCAST_BYTES:
        return join_with_hint(docs, "broadcast")
    key_filter = KeyFilter(results.select(xxhash64(*DOC_KEY)))
    candidates, unmatched = key_filter.split(docs, xxhash64(*doc_key()))
    if how in ("inner", "left_semi"):
        return join_with_hint(candidates, "merge")
    null_columns = (lit(None).cast(field.dataType) for field in value_fields)
    return join_with_hint(candidates, "merge").union(
        unmatched.select("*", *null_columns)
    )


def deduplicate_documents(
    docs: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return one arbitrary row per document, and the keys that are duplicated in ``keys``."""
    duplicate_keys = materialize(
        keys.groupBy(DOC_KEY).count().where("count > 1").drop("count")
    )
    if duplicate_keys.count():
        deduplicated = join_results(docs, duplicate_keys, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
        docs = join_results(docs, duplicate_keys, "left_anti").union(deduplicated)
    return docs, duplicate_keys


@contextmanager
def working_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new temporary directory under the shared directory, and delete it on exit."""
    temp_dir = new_temp_path(spark, label)
    files.make_folder(spark, temp_dir)
    try:
        yield temp_dir
    finally:
        files.remove_created_path(spark, temp_dir)


@contextmanager
def working_tables(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a ``Store`` whose temporary tables are deleted on exit.

    Unlike checkpoints, these tables support columnar compression and column pruning.
    """
    table_ids = itertools.count()
    with working_folder(spark, label) as temp_dir:

        def store(df: DataFrame) -> DataFrame:
            path = f"{temp_dir}/{next(table_ids)}"
            df.write.option("parquet.enable.dictionary", False).parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield store
