"""Test that operators that shuffle return the same result when shuffle output is lost mid-run."""

from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_near_duplicates
from tests.losses import repeated_losses
from tidetable.llm.jaccard_join import cluster_similar_documents
from tidetable.llm.line_dedup import remove_similar_lines
from tidetable.llm.postings import FAN_OUT_SETTING
from tidetable.llm.suffix_dedup import remove_duplicate_substrings
from tidetable.operators import joins
from tidetable.session import run_concurrently


def test_recovers_from_executor_loss_with_broadcast_disabled(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(FAN_OUT_SETTING, 5)
    rows = list(enumerate(generate_near_duplicates(0, 200, [20, 90], edits=5)))
    docs = documents(spark, rows)

    def check_line_dedup():
        result_df = remove_similar_lines(docs).drop("text")
        assert_rows_equal(result_df, brute_force.removed_lines(rows).items())

    def check_substring_dedup():
        assert_rows_equal(
            remove_duplicate_substrings(docs, batches=2).drop("text"),
            brute_force.repeats(rows, 200),
        )

    def check_clustering():
        clusters_df = cluster_similar_documents(docs).drop("text_hash", "is_first")
        assert_rows_equal(clusters_df, brute_force.components(rows))

    with repeated_losses(spark, seconds_between=4):
        run_concurrently(
            spark, check_line_dedup, check_substring_dedup, check_clustering
        )
