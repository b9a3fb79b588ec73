"""A fixed-size broadcast bitmap for approximate membership tests on a table's hashes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

FILTER_WORDS = 2**20


class HashFilter:
    """A fixed 8 MB bitmap with one bit set for each value of a single-column DataFrame."""

    def __init__(self, hashes: DataFrame):
        nonzero_words = (
            hashes.toDF("value")
            .groupBy(expr(f"shiftright(value, 6) & {FILTER_WORDS - 1}"))
            .agg(expr("bit_or(shiftleft(1L, int(value & 63)))"))
            .toArrow()
        )
        bitmap = np.zeros(FILTER_WORDS, np.int64)
        bitmap[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
        self._words = hashes.sparkSession.sparkContext.broadcast(bitmap)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return a membership mask that may have false positives but no false negatives."""
        hashes = hashes.astype(np.int64)
        return (
            self._words.value[hashes >> 6 & FILTER_WORDS - 1] >> (hashes & 63) & 1 > 0
        )
