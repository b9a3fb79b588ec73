"""Test that broadcast, prefiltered shuffle and full shuffle joins of results to documents agree."""

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, add_placeholder_columns
from tidetable.llm.documents import join_results, doc_key
from tidetable.llm.key_filter import MAX_BYTES_SETTING, KeyFilter
from tidetable.operators import joins


@pytest.mark.parametrize(("listed", "most_passed"), [(0, 0), (5_000, 9_000)])
def test_key_filter_has_no_false_negatives_and_few_false_positives(
    spark, listed, most_passed
):
    key_filter = KeyFilter(spark.range(listed).select(xxhash64("id")))
    candidate_df, rejected_df = key_filter.split(spark.range(100_000), xxhash64("id"))
    assert candidate_df.where(col("id") < listed).count() == listed
    assert 100_000 - rejected_df.count() == candidate_df.count() <= most_passed


def test_saturated_key_filter_passes_all_rows(spark, configure):
    configure(MAX_BYTES_SETTING, 4_096)
    key_filter = KeyFilter(spark.range(40_000).select(xxhash64("id")))
    splits = key_filter.split(spark.range(100_000), xxhash64("id"))
    assert [df.count() for df in splits] == [100_000, 0]


@pytest.mark.parametrize(
    ("broadcast_bytes", "filter_bytes"), [(2**20, 0), (-1, 2**20), (-1, 0)]
)
def test_all_join_strategies_return_same_rows(
    spark, configure, monkeypatch, broadcast_bytes, filter_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    configure(MAX_BYTES_SETTING, filter_bytes)
    docs = add_placeholder_columns(
        documents(spark, EDGE_CASE_DOCUMENTS), "block", "bits", "found"
    )
    keys_df = docs.where("nvl(doc_id, 1) IN (1, 9)").select(doc_key()).distinct()
    results_df = keys_df.withColumn("found", lit(7))
    rows = [(*row, "own", "own") for row in EDGE_CASE_DOCUMENTS]
    matched = [row for row in rows if row[0] in (None, 1, 9)]
    unmatched = [row for row in rows if row not in matched]
    assert_rows_equal(
        join_results(docs, results_df, "inner"), [(*row, 7) for row in matched]
    )
    assert_rows_equal(
        join_results(docs, results_df),
        [(*row, 7 if row in matched else None) for row in rows],
    )
    for how, expected in {"left_semi": matched, "left_anti": unmatched}.items():
        assert_rows_equal(
            join_results(docs, results_df.drop("found"), how),
            [(*row, "own") for row in expected],
        )
