"""A toxicity classifier: logistic regression on hashed word n-grams and skip-grams.

Training uses FTRL-proximal (McMahan et al., KDD 2013). Its per-coordinate learning rates fit rare
words quickly, and its L1 regularization keeps the weights sparse. During training, features are
scaled by their log-count ratio between the classes (Wang and Manning, ACL 2012), so that the
discriminative words in a long text are not outweighed by the rest.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, struct

from tidetable.llm.examples import get_labelled_texts, sample_labels
from tidetable.llm.ragged import RaggedArray, is_run_start
from tidetable.llm.tasks import map_text_column
from tidetable.llm.words import (
    NON_ALPHANUMERIC,
    hash_grams,
    hash_words,
    mix64,
    extract_word_prefixes,
)

THRESHOLD = 0.7
MAX_EXAMPLES = 30_000
SHARD_EXAMPLES = 8_000

FEATURE_BITS = 22
# The (size, step) of each n-gram type: unigrams, bigrams, and bigrams that skip one word.
GRAMS = ((1, 1), (2, 1), (2, 2))
# Word prefixes are features too, since inflected and misspelt forms tend to share them.
STEM_BYTES = (4, 5, 6, 7)

_BIAS = 1 << FEATURE_BITS

Example = tuple[np.ndarray, float]
"""A text's feature indices and its label."""


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL-proximal settings; the per-coordinate rate is ``alpha / (beta + sqrt(sum g**2))``."""

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.01
    epochs: int = 3

    def fit(self, examples: list[Example], feature_values: np.ndarray) -> np.ndarray:
        """Fit and return the weights, using one fixed value per feature across all examples."""
        z, squares = np.zeros((2, len(feature_values)), np.float32)
        for features, label in examples * self.epochs:
            x = feature_values[features]
            old_z = z[features]
            old_squares = squares[features]
            weights = self._weights(old_z, old_squares)
            gradient = float(_sigmoid(weights @ x) - label) * x
            squares[features] = new_squares = old_squares + gradient**2
            sigma = (np.sqrt(new_squares) - np.sqrt(old_squares)) / self.alpha
            z[features] = old_z + gradient - sigma * weights
        weights = np.zeros(len(z), np.float32)
        is_active = (z > self.l1) | (z < -self.l1)
        weights[is_active] = self._weights(z[is_active], squares[is_active])
        return weights

    def _weights(self, z: np.ndarray, squares: np.ndarray) -> np.ndarray:
        soft_thresholded = z - z.clip(-self.l1, self.l1)
        return -soft_thresholded / (
            (self.beta + np.sqrt(squares)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: ascending feature indices, their non-zero weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    ftrl: FtrlConfig = FtrlConfig(),
) -> ToxicityModel:
    """Train on at most ``max_examples`` rows of ``labels`` (``doc_id`` and a 0 or 1 ``label``).

    Each shard of the sample is fitted in a deterministic order, and the weights are averaged.
    With no training examples, the model scores every text 0.5.
    """
    sample = sample_labels(labels, max_examples)
    shard = pmod("draw", lit(max(1, math.ceil(sample.count() / SHARD_EXAMPLES))))
    texts = get_labelled_texts(docs, sample)
    features = map_text_column(
        texts, lambda batch: hash_features(batch).to_arrow(), "array<int>"
    )

    def fit_shard(table: pa.Table) -> pa.Table:
        # Examples are zero-copy views of the rows; sorting the table itself would copy it twice.
        feature_lists = table["features"]
        shard_labels = table["label"].to_pylist()
        order = np.argsort(table["draw"].to_numpy()).tolist()
        examples = [
            (feature_lists[i].values.to_numpy(), shard_labels[i]) for i in order
        ]
        feature_values = _log_count_ratios(examples)
        weights = ftrl.fit(examples, feature_values) * feature_values
        active_features = np.union1d(np.flatnonzero(weights), _BIAS)
        return pa.table(
            {"feature": active_features, "weight": weights[active_features]}
        )

    sums = (
        texts.select(shard.alias("shard"), "draw", "label", features.alias("features"))
        .groupBy("shard")
        .applyInArrow(fit_shard, "feature bigint, weight float")
        .groupBy("feature")
        .agg(F.sum("weight").alias("weight"), count("*").alias("shards"))
        .toArrow()
        .sort_by("feature")
    )
    if not len(sums):
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 0.0)
    # Every shard emits the bias (the last feature), so its count is the number of shards.
    mean_weights = sums["weight"].to_numpy() / sums["shards"][-1].as_py()
    return ToxicityModel(
        sums["feature"].to_numpy()[:-1], mean_weights[:-1], float(mean_weights[-1])
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 per full text; texts with no words use only the bias."""
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (model.features, model.weights, model.bias)
    )

    def predict(texts: RaggedArray) -> pa.Array:
        features, weights, bias = model_bc.value
        has_weight = np.zeros(_BIAS + 1, bool)
        has_weight[features] = True
        matched = hash_features(texts, has_weight)
        margins = matched.holding(
            weights[features.searchsorted(matched.values)]
        ).reduce(np.add)
        return pa.array(_sigmoid(margins + bias))

    return docs.withColumn("toxicity", map_text_column(docs, predict, "double"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the documents that score below ``threshold``, returning only the input columns."""
    scored = score(docs.select(struct("*").alias("doc"), "text"), model)
    return scored.where(col("toxicity") < threshold).select("doc.*")


def hash_features(
    texts: RaggedArray, feature_mask: np.ndarray | None = None
) -> RaggedArray:
    """Return each text's sorted, distinct features, optionally filtered by ``feature_mask``."""
    words = hash_words(texts, NON_ALPHANUMERIC)
    feature_groups = [hash_grams(words, size, step) for size, step in GRAMS]
    feature_groups += extract_word_prefixes(texts, NON_ALPHANUMERIC, STEM_BYTES)
    parts = [RaggedArray(np.full(len(texts), _BIAS), np.arange(len(texts) + 1))]
    for seed, grams in enumerate(feature_groups):
        parts.append(
            grams.holding(
                (mix64(grams.values, seed) >> 64 - FEATURE_BITS).view(np.int64)
            )
        )
    if feature_mask is not None:
        parts = [features.where(feature_mask[features.values]) for features in parts]
    pairs = np.sort(
        np.concatenate([part.owners() << 32 | part.values for part in parts])
    )
    pairs = pairs[is_run_start(pairs)]
    return RaggedArray(
        pairs.astype(np.int32), pairs.searchsorted(np.arange(len(texts) + 1) << 32)
    )


def _log_count_ratios(examples: list[Example], prior: float = 8.0) -> np.ndarray:
    """Return each feature's absolute log-count ratio, smoothed with ``prior`` pseudo-counts."""
    positive, negative = np.zeros((2, _BIAS + 1), np.float32)
    for features, label in examples:
        positive[features] += label
        negative[features] += 1 - label
    pos_rate = (positive.sum() + 1) / (positive.sum() + negative.sum() + 2)
    pos_rate = pos_rate.clip(1e-4, 1 - 1e-4)
    ratios = np.abs(
        np.log((positive / pos_rate + prior) / (negative / (1 - pos_rate) + prior))
    )
    ratios[_BIAS] = 1
    return ratios


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)
