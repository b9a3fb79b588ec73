"""Report queries that each apply one operator to the corpus tables in a directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, size, sort_array

from tidetable.llm import (
    bpe,
    chat_layouts,
    chat_template,
    decontamination,
    fingerprints,
    jaccard_join,
    line_dedup,
    quality,
    suffix_dedup,
    tables,
    token_counts,
    toxicity,
)
from tidetable.llm.chunks import get_tokenizer_path

BPE_FILE = "word_bpe_49k.json"
UNIGRAM_FILE = "piece_bpe_32k.model"


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text with near-duplicates of earlier lines removed."""
    deduped_df = line_dedup.remove_similar_lines(tables.read_documents(spark, sf_dir))
    n_removed = _array_size("removed_lines").alias("n_removed")
    return deduped_df.select("doc_id", n_removed, "removed_lines", "text")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return duplicate substring statistics and a hash of the remaining bytes per document."""
    deduped_df = suffix_dedup.remove_duplicate_substrings(
        tables.read_documents(spark, sf_dir)
    )
    return deduped_df.selectExpr(
        "doc_id",
        "bigint(nvl(octet_length(text), 0)) AS n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a connected component of near-duplicates."""
    components_df = jaccard_join.cluster_similar_documents(
        tables.read_documents(spark, sf_dir)
    )
    return components_df.select("doc_id", "n_shingles", "component_id")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the signature and fingerprint of each document."""
    fingerprints_df = fingerprints.add_fingerprints(
        tables.read_documents(spark, sf_dir)
    )
    return fingerprints_df.select("doc_id", "signature", "fingerprint")


def chat_training_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render each conversation with its loss mask, splitting long conversations into parts."""
    parts_df = chat_layouts.group_turns(tables.read(spark, sf_dir, "conversations"))
    return parts_df.select(
        "conv_id",
        "part",
        chat_template.render(parts_df.turns).alias("formatted"),
        chat_template.loss_spans(parts_df.turns).alias("loss_spans"),
    )


def unigram_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's tokens."""
    vocabulary = token_counts.UnigramVocabulary.load(get_tokenizer_path(UNIGRAM_FILE))
    counts_df = token_counts.count_tokens(
        tables.read_documents(spark, sf_dir), vocabulary
    )
    return counts_df.select("doc_id", "n_tokens")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, flagging those held out from training."""
    docs = tables.read_documents(spark, sf_dir)
    model = toxicity.train(docs, tables.read_training_labels(spark, sf_dir, "toxic"))
    return _select_predictions(
        toxicity.score(docs, model), "toxicity", toxicity.THRESHOLD
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for quality, flagging those held out from training."""
    docs = tables.read_documents(spark, sf_dir)
    model = quality.train(docs, tables.read_training_labels(spark, sf_dir, "quality"))
    return _select_predictions(quality.score(docs, model), "quality", quality.THRESHOLD)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the contaminated words and matching benchmark items for each document."""
    contamination_df = decontamination.find_contamination(
        tables.read_documents(spark, sf_dir), tables.read(spark, sf_dir, "benchmark")
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return contamination_df.select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning hashes of the token IDs and decoded text."""
    round_trip_df = bpe.encode_and_decode(
        tables.read_documents(spark, sf_dir), get_tokenizer_path(BPE_FILE)
    )
    joined_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return round_trip_df.select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _select_predictions(
    scored_df: DataFrame, score_col: str, threshold: float
) -> DataFrame:
    return scored_df.select(
        "doc_id",
        tables.is_held_out().alias("held_out"),
        col(score_col).alias("score"),
        (col(score_col) >= threshold).cast("int").alias("predicted"),
    )


def _array_size(array_col: str) -> Column:
    return size(array_col).cast("bigint")
