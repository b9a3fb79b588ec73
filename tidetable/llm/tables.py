"""Read the corpus tables from Parquet with explicit schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tidetable import files

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Spark's minimum file split size, which is a lot of text for a Python UDF.
_MIN_SPLIT_BYTES = 4 * 2**20


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from ``data_dir``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning if the table is too small for one split per core."""
    docs = read(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    if files.is_smaller_than(
        spark, f"{data_dir}/documents.parquet", parallelism * _MIN_SPLIT_BYTES
    ):
        return docs.repartition(parallelism, "doc_id")
    return docs


def is_held_out() -> Column:
    """Flag the third of documents held out from classifier training; null IDs are not held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Return ``doc_id`` and ``label`` from one column of ``labels``, excluding held-out rows."""
    labels = read(spark, data_dir, "labels").where(~is_held_out())
    return labels.select("doc_id", col(label_col).alias("label"))
