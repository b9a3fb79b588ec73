"""Build a size-bounded sample of labelled texts for training a classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from tidetable.session import materialize


def sample_labels(labels: DataFrame, max_examples: int) -> DataFrame:
    """Sample at most ``max_examples`` rows of ``doc_id`` and ``label``, by the hash of the id.

    Rows containing a null are dropped, and multiple labels for the same id are averaged.
    """
    valid_labels = labels.select("doc_id", col("label").cast("double")).dropna()
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))
    return materialize(mean_labels.orderBy(xxhash64("doc_id")).limit(max_examples))


def get_labelled_texts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Return ``text``, ``label`` and a pseudo-random ``draw`` for the sampled ids found in ``docs``.

    If an id has multiple texts, the minimum is used so the result never exceeds the sample size.
    """
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .groupBy(xxhash64("doc_id", lit("draw")).alias("draw"))
        .agg(F.min("text").alias("text"), F.min("label").alias("label"))
    )
