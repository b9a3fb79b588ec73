"""Task-local index-level and answer-level skipping for set-similarity joins (Wang et al., VLDB 2017)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tidetable.llm.postings import Shard
from tidetable.llm.ragged import (
    RaggedArray,
    as_structs,
    is_run_start,
    split_by_weight,
    concat_ranges,
)
from tidetable.llm.token_sets import is_similar

_PAIRS_PER_BATCH = 2**18
_TOKENS_PER_BATCH = 2**12
_LOW_32_MASK = 2**32 - 1


def candidate_pairs(shard: Shard) -> Iterator[pa.StructArray]:
    """Yield pairs of set IDs, with ``a < b``, that pass the prefix and positional filters.

    Each token's posting list is split into blocks by set size, each sorted by token position.
    A probe scans only the blocks whose size can match, and skips the rest of a block at the first
    entry that fails the positional filter.
    """
    _, list_keys, list_lengths = np.unique(
        shard.tokens, return_inverse=True, return_counts=True
    )
    shared = np.flatnonzero(list_lengths[list_keys] > 1)
    list_keys = list_keys[shared] << 32
    sizes = shard.sizes[shared]
    max_match_sizes = shard.reaches[shared]
    set_ids = shard.sets["set_id"][shard.owners[shared]]

    # The smaller set of a pair is indexed, so its postings must allow a match at least as large.
    index = np.flatnonzero(max_match_sizes >= sizes)
    index = index[np.lexsort((-max_match_sizes[index], (list_keys | sizes)[index]))]
    is_block_start = is_run_start((list_keys | sizes)[index])
    block_starts = np.flatnonzero(is_block_start)
    entry_keys = (
        np.cumsum(is_block_start) - 1 << 32 | _LOW_32_MASK - max_match_sizes[index]
    )

    block_heads = index[block_starts]
    first_block = np.maximum.accumulate(
        (list_keys | max_match_sizes)[block_heads]
    ).searchsorted(list_keys | sizes)
    end_block = (list_keys | sizes)[block_heads].searchsorted(
        list_keys | np.minimum(sizes, max_match_sizes), "right"
    )
    block_counts = np.maximum(end_block - first_block, 0)

    for probe_slice in split_by_weight(block_counts, _PAIRS_PER_BATCH):
        probes = np.repeat(
            np.arange(probe_slice.start, probe_slice.stop), block_counts[probe_slice]
        )
        blocks = concat_ranges(first_block[probe_slice], block_counts[probe_slice])
        starts = block_starts[blocks]
        entry_counts = (
            entry_keys.searchsorted(
                blocks << 32 | _LOW_32_MASK - sizes[probes], "right"
            )
            - starts
        )
        for batch in split_by_weight(entry_counts, _PAIRS_PER_BATCH):
            entries = index[concat_ranges(starts[batch], entry_counts[batch])]
            pairs = np.sort(
                [
                    np.repeat(set_ids[probes[batch]], entry_counts[batch]),
                    set_ids[entries],
                ],
                axis=0,
            )
            a, b = pairs[:, np.lexsort(pairs)]
            is_candidate = is_run_start(a, b) & (a != b)
            yield as_structs(a=a[is_candidate], b=b[is_candidate])


@dataclass(frozen=True)
class DeltaEncodedSets:
    """A group of similar sets, each encoded as tokens added to or removed from a pivot set.

    Member 0 is the pivot. Delta ``i`` adds ``tokens[i]`` to ``members[i]`` if its sign is 1, and
    removes it if its sign is -1.
    """

    pivot: np.ndarray
    sizes: np.ndarray
    members: np.ndarray
    tokens: np.ndarray
    signs: np.ndarray

    @classmethod
    def of(
        cls, pivot: np.ndarray, added: RaggedArray, removed: RaggedArray
    ) -> DeltaEncodedSets:
        """Build a group from the added and removed tokens, given as one row per non-pivot member."""
        return cls(
            pivot,
            len(pivot) + np.concatenate([[0], added.sizes - removed.sizes]),
            np.concatenate([added.owners(), removed.owners()]) + 1,
            np.concatenate([added.values, removed.values]),
            np.repeat([1, -1], [len(added.values), len(removed.values)]),
        )

    def overlaps(self, other: DeltaEncodedSets, pivot_overlap: int) -> np.ndarray:
        """Compute pairwise overlaps with another group's members from the overlap of the pivots."""
        overlaps = (
            pivot_overlap + self._gains(other.pivot)[:, None] + other._gains(self.pivot)
        )
        shared_tokens = np.intersect1d(self.tokens, other.tokens)
        for start in range(0, len(shared_tokens), _TOKENS_PER_BATCH):
            tokens = shared_tokens[start : start + _TOKENS_PER_BATCH]
            overlaps += self._changes(tokens) @ other._changes(tokens).T
        return overlaps

    def links_with(
        self, other: DeltaEncodedSets, pivot_overlap: int, threshold_pct: int
    ) -> bool:
        """Return whether any member is similar to any member of another group."""
        size_sums = self.sizes[:, None] + other.sizes
        return bool(
            is_similar(
                self.overlaps(other, pivot_overlap), size_sums, threshold_pct
            ).any()
        )

    def _gains(self, tokens: np.ndarray) -> np.ndarray:
        """Return each member's overlap with ``tokens`` minus the pivot's overlap."""
        return np.bincount(
            self.members, self.signs * np.isin(self.tokens, tokens), len(self.sizes)
        )

    def _changes(self, sorted_tokens: np.ndarray) -> np.ndarray:
        mask = np.isin(self.tokens, sorted_tokens)
        deltas = np.zeros((len(self.sizes), len(sorted_tokens)))
        columns = sorted_tokens.searchsorted(self.tokens[mask])
        deltas[self.members[mask], columns] = self.signs[mask]
        return deltas
