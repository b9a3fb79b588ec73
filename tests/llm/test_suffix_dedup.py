"""Test substring deduplication against a brute-force count of every sliding window."""

import random

import pytest

from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_near_duplicates,
    add_placeholder_columns,
)
from tidetable.llm.suffix_dedup import (
    CONTEXTS_PER_SALT_SETTING,
    remove_spans,
    find_duplicate_spans,
    remove_duplicate_substrings,
)
from tidetable.llm.suffix_index import SuffixIndex

RESULT_COLUMNS = ["doc_id", "removed_spans", "kept"]


def generate_texts_with_repeats(seed, width):
    """Generate texts from random, periodic and shared segments, many about ``width`` bytes long."""
    rng = random.Random(seed)

    def make_noise(length):
        return "".join(rng.choices("ab\x00é", k=length))

    shared = [make_noise(3 * width) for _ in range(4)] + [
        make_noise(n) * 9 * width for n in (1, 2, 7, 45)
    ]

    def make_segment():
        start = rng.randrange(width)
        length = rng.choice(
            [width // 2, rng.randrange(3 * width // 4, width + 2), 6 * width]
        )
        unique_run = make_noise(rng.randrange(8, 20)) * rng.randrange(width // 2)
        return rng.choice(
            [make_noise(length), unique_run, rng.choice(shared)[start : start + length]]
        )

    return [
        (n, "".join(make_segment() for _ in range(rng.randrange(5))))
        for n in range(150)
    ]


@pytest.mark.parametrize(
    ("width", "batches", "lane_contexts"), [(200, 4, 10**5), (200, 1, 4), (40, 2, 30)]
)
def test_matches_brute_force_on_generated_texts(
    spark, configure, width, batches, lane_contexts
):
    configure(CONTEXTS_PER_SALT_SETTING, lane_contexts)
    rows = generate_texts_with_repeats(batches, width)
    deduped_df = remove_duplicate_substrings(documents(spark, rows), width, batches)
    assert_rows_equal(
        deduped_df.select(RESULT_COLUMNS), brute_force.repeats(rows, width)
    )


def test_matches_require_min_length_and_stop_at_document_boundaries(spark):
    text = "".join(random.Random(0).choices("abcdefgh", k=900))
    rows = [(1, text), (2, text[:200]), (3, text[300:499]), (4, text[499:600])]
    deduped_df = remove_duplicate_substrings(
        documents(spark, rows, partitions=1), batches=1
    )
    expected = [(1, text[200:]), (2, ""), *rows[2:]]
    assert_rows_equal(deduped_df.selectExpr("doc_id", "string(kept)"), expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []])
def test_handles_edge_case_and_empty_tables(spark, rows):
    docs = add_placeholder_columns(
        documents(spark, rows), "kept", "removed_spans", "doc_hash", "offset"
    )
    deduped_df = remove_duplicate_substrings(docs, batches=2).select(
        *RESULT_COLUMNS, "doc_hash"
    )
    assert_rows_equal(
        deduped_df, [(*row, "own") for row in brute_force.repeats(rows, 200)]
    )


def test_reopened_index_merges_equal_size_levels_and_matches_all_earlier_batches(
    spark, tmp_path
):
    rows = list(enumerate(generate_near_duplicates(0, 60, [150], edits=5)))
    level_sizes = []
    for start in range(0, 60, 10):
        index = SuffixIndex(spark, str(tmp_path / "an index's folder"))
        index.add(documents(spark, rows[start : start + 10]))
        level_sizes.append([level.batches for level in index.levels])
    assert level_sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1], [4, 1, 1]]
    assert not [
        table for table in spark.catalog.listTables() if "suffixes" in table.name
    ]

    docs = documents(spark, rows)
    deduped_df = remove_spans(docs, find_duplicate_spans(docs, index.matches()))
    assert_rows_equal(deduped_df.select(RESULT_COLUMNS), brute_force.repeats(rows, 200))
