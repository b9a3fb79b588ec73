"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_near_duplicates,
    add_placeholder_columns,
)
from tidetable.llm.components import connected_components
from tidetable.llm.jaccard_join import drop_similar_documents, cluster_similar_documents
from tidetable.llm.postings import POSTINGS_PER_SALT_SETTING
from tidetable.llm.ragged import RaggedArray
from tidetable.llm.skip_search import DeltaEncodedSets
from tidetable.session import create_local_dataframe

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id"]


@pytest.mark.parametrize(
    ("size", "percent", "lengths", "edits", "vocabulary", "lane_postings"),
    [
        (5, 75, [2, 8, 60, 200], 6, 5_000, 10**6),
        (1, 75, [12, 30], 7, 200, 50),
        (2, 60, [10, 40], 9, 30, 200),
    ],
)
def test_near_duplicate_clusters_match_brute_force(
    spark, configure, size, percent, lengths, edits, vocabulary, lane_postings
):
    configure(POSTINGS_PER_SALT_SETTING, lane_postings)
    rows = list(
        enumerate(generate_near_duplicates(size, 700, lengths, edits, vocabulary))
    )
    clusters_df = cluster_similar_documents(documents(spark, rows), size, percent)
    assert_rows_equal(
        clusters_df.select(RESULT_COLUMNS), brute_force.components(rows, size, percent)
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []])
def test_handles_edge_cases_and_empty_tables(spark, rows):
    docs = add_placeholder_columns(
        documents(spark, rows), "node", "text_hash", "size", "component_id"
    )
    assert_rows_equal(
        cluster_similar_documents(docs).select(RESULT_COLUMNS),
        brute_force.components(rows),
    )


def test_keeps_one_row_per_cluster(spark):
    docs = add_placeholder_columns(
        documents(spark, EDGE_CASE_DOCUMENTS), "is_first", "count"
    )
    expected = [
        row for i, row in enumerate(EDGE_CASE_DOCUMENTS) if i not in (9, 11, 15)
    ]
    assert_rows_equal(
        drop_similar_documents(docs), [(*row, "own", "own") for row in expected]
    )


def test_delta_encoded_set_overlaps_are_exact():
    rng = random.Random(0)
    left, right = ([set(rng.sample(range(30), 15)) for _ in range(6)] for _ in range(2))

    def delta_encode(pivot, *members):
        def to_ragged(sets):
            return RaggedArray.of_sizes(
                np.array([x for s in sets for x in s]), list(map(len, sets))
            )

        added = [member - pivot for member in members]
        removed = [pivot - member for member in members]
        return DeltaEncodedSets.of(
            np.array(list(pivot)), to_ragged(added), to_ragged(removed)
        )

    overlaps = delta_encode(*left).overlaps(
        delta_encode(*right), len(left[0] & right[0])
    )
    assert overlaps.tolist() == [[len(a & b) for b in right] for a in left]


def test_connected_components_span_partitions(spark, sixteen_tasks):
    chain = random.Random(0).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((node, 150) for node in range(100, 150)), (7, 7)]
    roots_df = connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint")
    )
    assert_rows_equal(
        roots_df,
        [*((n, 0) for n in range(1, 60)), *((n, 100) for n in range(101, 151))],
    )


def test_similar_members_merge_clusters_with_dissimilar_pivots(spark):
    # Each group has two heavily duplicated texts whose similarity is below the threshold,
    # plus a variant of each that may connect the two clusters.
    rng, rows = random.Random(3), []
    for group in range(12):
        words = [f"g{group}w{i}" for i in range(120)]
        for start in [0] * 5 + [20] * 5 + [4, 16 if group % 2 else 19]:
            rows.append(
                (len(rows), " ".join(rng.sample(words[start : start + 100], 100)))
            )
    expected = brute_force.components(rows, size=1)
    assert len({component for *_, component in expected}) == 18
    assert_rows_equal(
        cluster_similar_documents(documents(spark, rows), shingle_words=1).select(
            RESULT_COLUMNS
        ),
        expected,
    )
