"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode.

    spark-submit corpus_pipeline.py TABLE_FOLDER OUTPUT_FOLDER

Each stage takes the session, the previous stage's output, and the directory containing ``labels``
and ``benchmark``. Its result is checkpointed to Parquet, so losing an executor recomputes at most
part of one stage. Each stage first triggers executor GC to shrink the JVM heap, so executors need
not hold the previous stage's shuffle memory while running the next stage's Python workers.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct

from tidetable.llm import (
    bpe,
    decontamination,
    jaccard_join,
    line_dedup,
    tables,
    toxicity,
)
from tidetable.llm.chunks import get_tokenizer_path
from tidetable.llm.documents import CORPUS_SETTINGS
from tidetable.llm.queries import BPE_FILE
from tidetable.session import build_session, trigger_executor_gc, new_temp_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled data in ``sf_dir`` and drop toxic documents."""
    trigger_executor_gc(spark)
    training_docs = tables.read(spark, sf_dir, "documents")
    model = toxicity.train(
        training_docs, tables.read_training_labels(spark, sf_dir, "toxic")
    )
    return toxicity.drop_toxic(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents left blank as a result."""
    trigger_executor_gc(spark)
    deduped_df = line_dedup.remove_similar_lines(
        docs.select("doc_id", "text", struct("*").alias("doc"))
    )
    doc = col("doc").withField("text", col("text"))
    if "n_chars" in docs.columns:
        doc = doc.withField("n_chars", length("text").cast("bigint"))
    filtered_df = deduped_df.where(
        (size("removed_lines") == 0) | col("text").rlike(r"\S")
    )
    return filtered_df.select(doc.alias("doc")).select("doc.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    trigger_executor_gc(spark)
    return jaccard_join.drop_similar_documents(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    trigger_executor_gc(spark)
    return decontamination.drop_contaminated(
        docs, tables.read(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document and return its ``doc_id``, ``n_tokens`` and ``token_ids``."""
    trigger_executor_gc(spark)
    encoded_df = bpe.encode(docs, get_tokenizer_path(BPE_FILE))
    return encoded_df.selectExpr(
        "doc_id", "bigint(size(token_ids)) AS n_tokens", "token_ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Null and empty texts go through the same filters as other texts and produce no tokens. Rows with
    the same id and text are deduplicated. Every stage except the last preserves its input columns.
    """
    docs = tables.read_documents(spark, sf_dir)
    checkpoint_dir = new_temp_path(spark, "corpus")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{checkpoint_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline with the input and output directories given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    spark = build_session("corpus pipeline", CORPUS_SETTINGS)
    run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
