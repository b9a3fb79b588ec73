"""A k-nearest-neighbours text quality classifier based on latent semantic analysis.

Each text is represented as a hashed TF-IDF vector and projected using a truncated SVD of the
labelled sample. The projected training vectors are broadcast, and every document is compared with
all of them by exact search, using one matrix multiplication per block of documents.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidetable.llm.examples import get_labelled_texts, sample_labels
from tidetable.llm.ragged import RaggedArray
from tidetable.llm.tasks import map_text_column
from tidetable.llm.words import (
    WHITE_SPACE,
    find_words,
    normalize_text,
    hash_words,
    mix64,
)

THRESHOLD = 0.5
MAX_EXAMPLES = 6_000
DIMENSIONS = 64
NEIGHBOURS = 15

# Each word yields two features: the word and its shape, which captures case, symbols and repetition.
WORD_TERMS, FORM_TERMS = 1_792, 256
TERMS = WORD_TERMS + FORM_TERMS

_BLOCK_ROWS = 128
_POWER_ITERATIONS, _SPARE_DIMENSIONS = 4, 16

_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[list(string.digits.encode())] = ord("0")
_BYTE_CLASSES[list(string.ascii_uppercase.encode())] = ord("A")
_BYTE_CLASSES[[*string.ascii_lowercase.encode(), *range(128, 256)]] = ord("a")


class QualityModel(NamedTuple):
    """The term-to-latent-space projection, with the L2-normalized training vectors and labels."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
) -> QualityModel:
    """Fit a model on up to ``max_examples`` rows of ``labels`` (``doc_id`` and a 0/1 ``label``).

    Texts are vectorized on the executors. Per example, fitting uses 8 kB and the model 260 bytes.
    """
    texts = get_labelled_texts(docs, sample_labels(labels, max_examples))

    def vectorize(batch: RaggedArray) -> pa.Array:
        return RaggedArray(
            compute_term_weights(batch).ravel(), TERMS * np.arange(len(batch) + 1)
        ).to_arrow()

    terms = map_text_column(texts, vectorize, "array<float>").alias("terms")
    sample = texts.select("draw", "label", terms).toArrow().sort_by("draw")
    weights = sample["terms"].combine_chunks().flatten().to_numpy().reshape(-1, TERMS)

    idf = np.log((1 + len(weights)) / (1 + np.count_nonzero(weights, axis=0))) + 1
    idf = idf.astype(np.float32)
    projection = idf[:, None] * _top_singular_vectors(
        _l2_normalize(weights * idf), dimensions
    )
    return QualityModel(
        projection, _l2_normalize(weights @ projection), sample["label"].to_numpy()
    )


def score(
    docs: DataFrame, model: QualityModel, neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Add a ``quality`` column: the nearest neighbours' mean label, weighted by cosine similarity.

    All examples tied with the k-th neighbour are included. A text with no words, or no positive
    similarity to any example, scores 0. A model with no examples scores every text 0.5.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def predict(texts: RaggedArray) -> pa.Array:
        projection, vectors, labels = broadcast_model.value
        if not len(labels):
            return pa.array(np.full(len(texts), 0.5))
        blocks = (
            texts[start : start + _BLOCK_ROWS]
            for start in range(0, len(texts), _BLOCK_ROWS)
        )
        similarities = (
            _l2_normalize(compute_term_weights(block) @ projection) @ vectors.T
            for block in blocks
        )
        return pa.array(
            np.concatenate(
                [knn_vote(block, labels, neighbours) for block in similarities]
            )
        )

    return docs.withColumn("quality", map_text_column(docs, predict, "double"))


def knn_vote(
    similarities: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    """Return each row's weighted mean label over its nearest neighbours with positive similarity."""
    kth_index = max(len(labels) - neighbours, 0)
    cutoff = np.partition(similarities, kth_index, axis=1)[:, kth_index, None]
    rows, neighbour_indices = np.nonzero(
        similarities >= np.maximum(cutoff, np.finfo(np.float32).tiny)
    )
    weights = similarities[rows, neighbour_indices].astype(float)
    weighted_sums = np.bincount(
        rows, weights * labels[neighbour_indices], len(similarities)
    )
    return weighted_sums / np.maximum(
        np.bincount(rows, weights, len(similarities)), np.finfo(float).tiny
    )


def compute_term_weights(texts: RaggedArray) -> np.ndarray:
    """Return a document-term matrix holding the square root of each term count."""
    words = hash_words(texts)
    starts, lengths = find_words(normalize_text(texts, WHITE_SPACE))
    word_shapes = (
        (words.values == np.roll(words.values, 1)) & (words.positions() > 0)
    ).astype(np.uint64)
    for offsets in (0, lengths >> 1, lengths - 1):
        word_shapes = (
            word_shapes << 8 | _BYTE_CLASSES[texts.values[starts.values + offsets]]
        )
    terms = [
        mix64(words.values) % WORD_TERMS,
        WORD_TERMS + mix64(word_shapes) % FORM_TERMS,
    ]
    flat_indices = (np.array(terms).view(np.int64) + TERMS * words.owners()).ravel()
    counts = np.bincount(flat_indices, minlength=TERMS * len(texts))
    return np.sqrt(counts, dtype=np.float32).reshape(-1, TERMS)


def _top_singular_vectors(matrix: np.ndarray, num_components: int) -> np.ndarray:
    """Find the leading right singular vectors by subspace iteration (Halko et al., 2011)."""
    shape = matrix.shape[1], num_components + _SPARE_DIMENSIONS
    basis = np.random.default_rng(0).standard_normal(shape, np.float32)
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    return (
        basis @ np.linalg.svd(matrix @ basis, full_matrices=False).Vh[:num_components].T
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
