"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import pytest

from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_near_duplicates,
    add_placeholder_columns,
)
from tidetable.llm.line_dedup import remove_similar_lines
from tidetable.llm.postings import POSTINGS_PER_SALT_SETTING


def test_removes_line_at_threshold_even_if_its_match_is_removed(spark):
    rows = [(2, "a b c d\n\na b c d e\nx y\n"), (1, "C  B\tA a"), (3, "a b x y\ny x")]
    deduped_df = remove_similar_lines(documents(spark, rows))
    assert_rows_equal(
        deduped_df, [(1, "C  B\tA a", []), (2, "\nx y\n", [0, 2]), (3, "a b x y", [1])]
    )


@pytest.mark.parametrize(
    ("percent", "lengths", "edits", "vocabulary", "lane_postings"),
    [
        (75, [3, 12, 60, 150, 400], 30, 5_000, 10**6),
        (75, [20], 9, 90, 60),
        (50, [6, 30], 14, 300, 150),
    ],
)
def test_removed_lines_match_brute_force(
    spark, configure, percent, lengths, edits, vocabulary, lane_postings
):
    configure(POSTINGS_PER_SALT_SETTING, lane_postings)
    lines = generate_near_duplicates(percent, 800, lengths, edits, vocabulary)
    rows = [(i * 37 % 800, "\n".join(lines[i : i + 4])) for i in range(0, 800, 4)]
    deduped_df = remove_similar_lines(documents(spark, rows), percent)
    assert_rows_equal(
        deduped_df.drop("text"), brute_force.removed_lines(rows, percent).items()
    )


def test_handles_edge_case_documents(spark):
    docs = add_placeholder_columns(
        documents(spark, EDGE_CASE_DOCUMENTS), "text_hash", "line_no", "removed_lines"
    )
    # The passage with id 9 is a near-duplicate of a line with a null id, and null ids sort first.
    expected_changes = {4: ("\n", [0, 2]), 8: ("", [0]), 9: ("", [0]), 15: ("", [0])}
    expected = []
    for i, (doc_id, text) in enumerate(EDGE_CASE_DOCUMENTS):
        remaining_text, removed_lines = expected_changes.get(i, (text, []))
        expected.append((doc_id, remaining_text, "own", "own", removed_lines))
    assert_rows_equal(remove_similar_lines(docs), expected)


def test_treats_duplicate_rows_as_one_document_and_handles_empty_table(spark):
    duplicates_df = documents(spark, [(1, "a b\nb a")] * 2)
    assert_rows_equal(remove_similar_lines(duplicates_df), [(1, "a b", [1])] * 2)
    assert remove_similar_lines(documents(spark, [])).count() == 0
