"""Test the toxicity and quality classifiers: held-out accuracy, components and edge cases."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import lit, nvl

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    sample_words,
    add_placeholder_columns,
)
from tidetable.llm import quality, queries, tables, toxicity
from tidetable.llm.examples import sample_labels
from tidetable.session import create_local_dataframe

LABELS_SCHEMA = "doc_id bigint, label int"


@pytest.mark.parametrize(
    ("query", "column", "least_accuracy", "least_recall"),
    [
        (queries.toxicity_scores, "toxic", 0.97, 0.8),
        (queries.quality_scores, "quality", 0.98, 0.95),
    ],
)
def test_held_out_accuracy(
    spark, larger_tables, query, column, least_accuracy, least_recall
):
    scores_df = query(spark, larger_tables).where("held_out")
    labelled_df = scores_df.join(tables.read(spark, larger_tables, "labels"), "doc_id")
    y_true, y_pred = np.array(collect_rows(labelled_df.select(column, "predicted"))).T
    assert (y_true == y_pred).mean() >= least_accuracy
    assert all(
        (y_pred[y_true == label] == label).mean() >= least_recall for label in (0, 1)
    )


def test_training_labels_exclude_held_out_split(spark, sample_tables):
    labels_df = tables.read_training_labels(spark, sample_tables, "toxic")
    assert (
        labels_df.count()
        > 0
        == labels_df.where("crc32(binary(string(doc_id))) % 3 = 1").count()
    )


def test_sample_labels_limits_size_and_averages_labels_per_id(spark):
    rows = [(1, 1), (1, 0), (2, None), (None, 1), (3, 1)]
    assert_rows_equal(
        sample_labels(create_local_dataframe(spark, rows, LABELS_SCHEMA), 10),
        [(1, 0.5), (3, 1.0)],
    )
    assert (
        sample_labels(create_local_dataframe(spark, rows, LABELS_SCHEMA), 1).count()
        == 1
    )


def test_ftrl_matches_published_update_rule():
    config = toxicity.FtrlConfig(alpha=0.5, beta=1.0, l1=0.6, l2=0.1, epochs=4)
    examples = [[0, 1], [0, 2], [0, 1, 3], [2]]
    labels = [1, 0, 1, 0]
    z, n = [0.0] * 5, [0.0] * 5

    def compute_weight(i):
        if abs(z[i]) <= 0.6:
            return 0.0
        return -(z[i] - math.copysign(0.6, z[i])) / ((1 + math.sqrt(n[i])) / 0.5 + 0.1)

    for features, label in [*zip(examples, labels)] * 4:
        weights = [compute_weight(i) for i in features]
        gradient = 1 / (1 + math.exp(-sum(weights))) - label
        for i, w in zip(features, weights):
            z[i] += (
                gradient - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / 0.5 * w
            )
            n[i] += gradient**2

    fitted_weights = config.fit(
        list(zip(map(np.array, examples), labels)), np.ones(5, np.float32)
    )
    assert fitted_weights == pytest.approx(
        [compute_weight(i) for i in range(5)], abs=1e-5
    )


def test_sparse_model_detects_toxic_word_at_end_of_long_text(spark):
    # "zorgle" is a made-up insult.
    rng = random.Random(0)
    rows = [
        (n, " ".join(sample_words(rng, 40)) + " zorgle" * (n % 4 == 0))
        for n in range(400)
    ]
    labels_df = create_local_dataframe(
        spark, [(n, int(n % 4 == 0)) for n in range(400)], LABELS_SCHEMA
    )
    model = toxicity.train(documents(spark, rows), labels_df)
    assert 0 < len(model.features) < 50
    retrained_model = toxicity.train(
        documents(spark, rows[::-1], partitions=5), labels_df
    )
    assert retrained_model.weights.tolist() == model.weights.tolist()

    test_rows = [(1, f"{LONG_TEXT} Zorgle!"), (2, LONG_TEXT), (3, None)]
    docs = add_placeholder_columns(documents(spark, test_rows), "toxicity", "doc")
    assert_rows_equal(
        toxicity.drop_toxic(docs, model),
        [(*row, "own", "own") for row in test_rows[1:]],
    )


def test_knn_vote_weights_by_similarity_and_includes_ties():
    cosines = np.array(
        [[0.9, 0.3, 0.1, -0.5], [0.5, 0.25, 0.25, 0.1], [0, -1, 0, 0]], np.float32
    )
    votes = quality.knn_vote(cosines, np.array([1.0, 0.0, 1.0, 1.0]), neighbours=2)
    assert votes == pytest.approx([0.75, 0.75, 0.0])


@pytest.mark.parametrize(
    ("classifier", "column"), [(toxicity, "toxicity"), (quality, "quality")]
)
def test_edge_case_documents_and_labels_produce_valid_scores(spark, classifier, column):
    docs = add_placeholder_columns(
        documents(spark, EDGE_CASE_DOCUMENTS), column, "label", "draw"
    )
    rows = [
        (1, 0),
        (2, 1),
        (4, None),
        (6, 1),
        (7, 0),
        (9, 1),
        (9, 0),
        (None, 1),
        (404, 1),
    ]
    model = classifier.train(docs, create_local_dataframe(spark, rows, LABELS_SCHEMA))
    scores = collect_rows(
        classifier.score(docs, model).select(nvl("text", lit("")), column)
    )
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert len({score for text, score in scores if not text.strip()}) == 1
    assert classifier.score(docs.limit(0), model).count() == 0

    untrained_model = classifier.train(
        docs, create_local_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert set(
        collect_rows(classifier.score(docs, untrained_model).select(column))
    ) == {(0.5,)}
    single_class_model = classifier.train(
        docs, create_local_dataframe(spark, [(7, 0)], LABELS_SCHEMA)
    )
    assert max(
        collect_rows(classifier.score(docs, single_class_model).select(column))
    ) <= (0.5,)
