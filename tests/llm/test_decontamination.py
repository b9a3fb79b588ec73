"""Test that winnowing finds exactly the same n-gram matches as a brute-force search."""

import random

import pytest

from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    apply_random_edits,
    sample_words,
    add_placeholder_columns,
)
from tidetable.llm.decontamination import drop_contaminated, find_contamination
from tidetable.session import create_local_dataframe

BENCHMARK_SCHEMA = "item_id bigint, text string"
EDGE_CASE_ITEMS = [
    (1, None),
    (2, " ?! "),
    (3, "one"),
    (3, "one"),
    (10, "Without, an ID"),
    (None, "the least"),
    (5, "İstanbul ΟΔΟΣ"),
    (6, LONG_TEXT[-90:]),
]


@pytest.mark.parametrize(
    ("vocabulary", "width", "gram"), [(5_000, 10, 5), (3, 10, 5), (9, 6, 2)]
)
def test_detects_full_and_partial_contamination(spark, vocabulary, width, gram):
    rng = random.Random(vocabulary)
    passages = [
        sample_words(rng, rng.choice([4, 7, 9, 10, 11, 30]), vocabulary)
        for _ in range(25)
    ]
    rows = []
    for doc_id in range(150):
        leaked_words = apply_random_edits(
            rng, rng.choice(passages), rng.randrange(3), vocabulary
        )
        prefix, suffix = (
            sample_words(rng, rng.choice([0, 1, 20]), vocabulary) for _ in range(2)
        )
        rows.append(
            (
                doc_id,
                rng.choice([" ", ", ", "\n"])
                .join(prefix + leaked_words + suffix)
                .upper(),
            )
        )
    items = list(enumerate(map(" ".join, passages)))
    benchmark_df = create_local_dataframe(spark, items, BENCHMARK_SCHEMA)
    contamination_df = find_contamination(
        documents(spark, rows), benchmark_df, width, gram
    )
    assert_rows_equal(contamination_df, brute_force.contamination(rows, items, width))


@pytest.mark.parametrize(
    ("rows", "items"),
    [
        (EDGE_CASE_DOCUMENTS, EDGE_CASE_ITEMS),
        (EDGE_CASE_DOCUMENTS, []),
        ([], EDGE_CASE_ITEMS),
    ],
)
def test_handles_edge_cases_and_empty_tables(spark, rows, items):
    docs = add_placeholder_columns(
        documents(spark, rows), "text_hash", "item_id", "words", "n_words"
    )
    benchmark_df = add_placeholder_columns(
        create_local_dataframe(spark, items, BENCHMARK_SCHEMA), "doc_id"
    )
    expected = brute_force.contamination(rows, items)
    assert_rows_equal(find_contamination(docs, benchmark_df), expected)
    clean_rows = [
        row + ("own",) * 4 for row, result in zip(rows, expected) if not result[2]
    ]
    assert_rows_equal(drop_contaminated(docs, benchmark_df), clean_rows)
