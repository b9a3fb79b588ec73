"""Hashed token sets and candidate filters for exact Jaccard similarity joins.

Thresholds are integer percentages, which keeps threshold comparisons exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    concat,
    expr,
    least,
    lit,
    sequence,
    size,
)

from tidetable.llm.expressions import let
from tidetable.llm.ragged import RaggedArray, as_structs, is_run_start
from tidetable.llm.tasks import map_tasks, iter_text_batches
from tidetable.llm.words import mix64

Numbers = Column | np.ndarray

# A set is identified by a 128-bit fingerprint: two sums of its rehashed tokens.
SET_KEY = ["set_key_1", "set_key_2"]

COUNTER_BITS = 22
_SLICE_COUNTERS = 2**16
_SLICES_SCHEMA = "slice bigint, counters binary"
_TOKENS_PER_SIGNATURE_WORD = 48


class TokenFrequencyOrder:
    """A global token ordering: by corpus frequency, then by hash.

    Tokens share ``2**COUNTER_BITS`` counters, so the broadcast is 4 MB at any corpus size. A rare
    token that collides with common ones is a less selective filter, but results are unaffected.
    """

    def __init__(self, docs: DataFrame, tokenize: Callable[[RaggedArray], RaggedArray]):
        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.StructArray]:
            counts = np.zeros(1 << COUNTER_BITS, np.uint32)
            for batch in batches:
                for _, texts in iter_text_batches(batch["text"]):
                    np.add.at(
                        counts, _counter_index(tokenize(texts).values), np.uint32(1)
                    )
            slices = counts.reshape(-1, _SLICE_COUNTERS)
            nonzero_ids = np.flatnonzero(slices.any(axis=1))
            compressed = [
                pa.compress(slices[i], "zstd", asbytes=True) for i in nonzero_ids
            ]
            yield as_structs(
                slice=nonzero_ids, counters=pa.array(compressed, pa.binary())
            )

        slices = map_tasks(
            docs.select("text"), count_partition, _SLICES_SCHEMA
        ).groupBy("slice")
        levels = np.zeros(1 << COUNTER_BITS, np.uint8)
        for slice_id, data in slices.applyInArrow(
            _aggregate_frequency_levels, _SLICES_SCHEMA
        ).collect():
            levels.reshape(-1, _SLICE_COUNTERS)[slice_id] = np.frombuffer(
                data, np.uint8
            )
        self._levels = docs.sparkSession.sparkContext.broadcast(levels)

    def levels(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's frequency level, on a logarithmic scale from 0 to 255."""
        return self._levels.value[_counter_index(tokens)].astype(np.uint64)

    def sorted_sets(self, tokens: RaggedArray) -> RaggedArray:
        """Return each row's distinct tokens, rarest first."""
        row_bits = (len(tokens) + 1).bit_length()
        ranks = self.levels(tokens.values) << 56 | tokens.values >> 8
        sort_keys = tokens.owners().view(np.uint64) << 64 - row_bits | ranks >> row_bits
        order = np.argsort(sort_keys)
        sort_keys = sort_keys[order]
        values = tokens.values[order]
        if (is_run_start(values) > is_run_start(sort_keys)).any():
            values = values[np.lexsort((values, sort_keys))]
        return tokens.holding(values).where(is_run_start(sort_keys, values))


def compute_set_keys(sets: RaggedArray) -> dict[str, np.ndarray]:
    """Return the ``SET_KEY`` fingerprint columns for each set."""
    return {
        name: sets.holding(mix64(sets.values, seed)).reduce(np.add)
        for seed, name in enumerate(SET_KEY)
    }


def min_overlap(sizes: np.ndarray, threshold_pct: int) -> np.ndarray:
    """Return the minimum overlap for a match, which is also the minimum size of a matching set."""
    return -(-threshold_pct * sizes // 100)


def extract_prefixes(sets: RaggedArray, threshold_pct: int) -> RaggedArray:
    """Return the shortest prefixes of sorted sets such that similar sets always share a token."""
    sizes = np.minimum(
        sets.sizes - min_overlap(sets.sizes, threshold_pct) + 1, sets.sizes
    )
    return sets.cut(sets.starts, sizes)


def is_similar(overlap: Numbers, size_sum: Numbers, threshold_pct: int) -> Numbers:
    """Return whether two sets meet the Jaccard threshold, given their overlap and summed sizes."""
    return overlap * float(100 + threshold_pct) >= size_sum * float(threshold_pct)


def may_be_similar(distance: Numbers, size_sum: Numbers, threshold_pct: int) -> Numbers:
    """Return whether sets with a symmetric difference of ``distance`` can meet the threshold."""
    return distance * float(100 + threshold_pct) <= size_sum * float(
        100 - threshold_pct
    )


def signature_word_count(sizes: np.ndarray) -> np.ndarray:
    """Return each set's signature width in 64-bit words, always a power of two."""
    return 1 << np.ceil(
        np.log2(np.maximum(sizes / _TOKENS_PER_SIGNATURE_WORD, 1))
    ).astype(int)


def compute_signatures(sets: RaggedArray) -> RaggedArray:
    """Build a bitmap signature per set, where every token flips one bit (Sandes et al., 2020).

    Shared tokens cancel out, so the Hamming distance between two bitmaps, XOR-folded to the
    narrower width, is a lower bound on the size of the sets' symmetric difference.
    """
    widths = signature_word_count(sets.sizes)
    bitmaps = RaggedArray.of_sizes(np.zeros(widths.sum(), np.uint64), widths)
    bit_idx = (sets.values >> 32).view(np.int64) & np.repeat(
        64 * widths - 1, sets.sizes
    )
    word_idx = np.repeat(bitmaps.starts, sets.sizes) + (bit_idx >> 6)
    np.bitwise_xor.at(
        bitmaps.values, word_idx, np.uint64(1) << (bit_idx & 63).view(np.uint64)
    )
    return bitmaps


def signature_distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two signature columns."""
    width = least(size(left), size(right))

    def count_differing_bits(combined: Column) -> Column:
        def xor_fold(word_idx: Column) -> Column:
            indices = sequence(word_idx, size(combined) - 1, width)
            return aggregate(
                indices, expr("0L"), lambda acc, i: acc.bitwiseXOR(combined[i])
            )

        word_indices = sequence(lit(0), width - 1)
        return aggregate(
            word_indices, lit(0), lambda acc, i: acc + bit_count(xor_fold(i))
        )

    return let(concat(left, right), count_differing_bits)


class SignatureTable:
    """The signatures of one task's sets, XOR-folded to each distinct signature width."""

    def __init__(self, words: np.ndarray, sizes: np.ndarray):
        self._widths = signature_word_count(sizes)
        bitmaps = RaggedArray.of_sizes(words.view(np.uint64), self._widths)
        self._folded = []
        for width in np.unique(self._widths).tolist():
            is_wide = self._widths >= width
            wide = bitmaps.take(np.flatnonzero(is_wide))
            folded = np.bitwise_xor.reduceat(
                wide.values.reshape(-1, width), wide.starts // width
            )
            self._folded.append((width, np.cumsum(is_wide) - 1, folded.T.copy()))

    def distance(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the signature Hamming distance for each pair of set indices."""
        min_widths = np.minimum(self._widths[left], self._widths[right])
        distances = np.zeros(len(left), int)
        for width, index, folded in self._folded:
            pairs = np.flatnonzero(min_widths == width)
            left_idx = index[left[pairs]]
            right_idx = index[right[pairs]]
            n_bits = distances[pairs]
            for word in folded if len(pairs) else ():
                n_bits += np.bitwise_count(word[left_idx] ^ word[right_idx])
            distances[pairs] = n_bits
        return distances


def _counter_index(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> 64 - COUNTER_BITS).view(np.int64)


def _aggregate_frequency_levels(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum one counter slice across tasks and log-scale each count's excess over the median."""
    totals = np.zeros(_SLICE_COUNTERS, np.int64)
    for batch in batches:
        for payload in batch["counters"].to_pylist():
            totals += np.frombuffer(
                pa.decompress(payload, 4 * _SLICE_COUNTERS, "zstd"), np.uint32
            )
    levels = np.minimum(8 * np.log2(1 + np.maximum(totals - np.median(totals), 0)), 255)
    counters = pa.array([levels.astype(np.uint8).tobytes()])
    yield pa.record_batch({"slice": batch["slice"][:1], "counters": counters})
