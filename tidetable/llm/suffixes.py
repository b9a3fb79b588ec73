"""Task-local suffix sampling and match extension for a sparse suffix array.

Every window of ``width`` bytes has an *anchor* (minimizer): the position with the smallest hash
among those whose *head*, the next ``HEAD_BYTES`` bytes, fits in the window. Identical windows have
the same anchor offset, and adjacent windows usually share an anchor, so indexing about one suffix
in 85 finds every duplicate 200-byte window.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tidetable.llm.ragged import RaggedArray, is_run_start, sliding_argmin
from tidetable.llm.words import sliding_uint64_view, mix64

HEAD_BYTES = 32

_WINDOWS_PER_BATCH = 2**15
_CONTEXTS_PER_BATCH = 2**13


def find_anchors(texts: RaggedArray, width: int) -> RaggedArray:
    """Return the anchors of each text as byte offsets into the batch."""
    n_candidates = width - HEAD_BYTES + 1
    blocks = sliding_uint64_view(texts.values)
    anchor_batches = [np.zeros(0, np.int64)]
    for start in range(0, len(blocks) - width + 1, _WINDOWS_PER_BATCH):
        minimizers = sliding_argmin(
            mix64(blocks[start : start + _WINDOWS_PER_BATCH + n_candidates - 1]),
            n_candidates,
        )
        first_windows = np.flatnonzero(is_run_start(minimizers))
        anchors = start + minimizers[first_windows]
        last_windows = np.append(first_windows[1:], len(minimizers)) - 1
        # Keep an anchor only if at least one of its windows lies entirely within a single text.
        row_indices = texts.bounds.searchsorted(anchors, "right") - 1
        earliest = np.maximum(start + first_windows, texts.bounds[row_indices])
        latest = np.minimum(start + last_windows, texts.bounds[row_indices + 1] - width)
        anchor_batches.append(
            _prune_periodic_anchors(texts, anchors[earliest <= latest], width)
        )
    anchors = np.concatenate(anchor_batches)
    anchors = anchors[is_run_start(anchors)]
    return RaggedArray(anchors, anchors.searchsorted(texts.bounds))


def _prune_periodic_anchors(
    texts: RaggedArray, anchors: np.ndarray, width: int
) -> np.ndarray:
    """Drop redundant anchors in periodic text, which produces one anchor per period.

    In each run of anchors with identical contexts, keep the first, the last and one per ``width``
    bytes. These match each other, so they cover the dropped anchors, and anything that matches a
    dropped anchor also matches them.
    """
    bytes_before = width - HEAD_BYTES
    row_indices = texts.bounds.searchsorted(anchors, "right") - 1
    starts = texts.bounds[row_indices]
    ends = texts.bounds[row_indices + 1]
    in_same_text = (anchors[:-1] - bytes_before >= starts[1:]) & (
        anchors[1:] + width <= ends[1:]
    )
    candidates = 1 + np.flatnonzero(
        in_same_text & (np.diff(texts.values[anchors]) == 0)
    )
    if not len(candidates):
        return anchors
    contexts = sliding_window_view(texts.values, bytes_before + width)
    matches_previous = np.zeros(len(anchors) + 1, bool)
    for start in range(0, len(candidates), _CONTEXTS_PER_BATCH):
        batch = candidates[start : start + _CONTEXTS_PER_BATCH]
        is_equal = (
            contexts[anchors[batch] - bytes_before]
            == contexts[anchors[batch - 1] - bytes_before]
        )
        matches_previous[batch] = is_equal.all(axis=1)
    return anchors[
        is_run_start(anchors // width) | ~(matches_previous[:-1] & matches_previous[1:])
    ]


def compare_windows(
    contexts: RaggedArray, bytes_before: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find duplicate windows around anchors located ``bytes_before`` bytes into their contexts.

    Return two masks, where ``[shift, i]`` refers to the window starting ``shift`` bytes before
    anchor ``i``. The first flags windows that another anchor has at the same shift, and the second
    flags one representative per distinct window. Two windows are equal if both the suffixes at
    their anchors and the reversed texts before them share a long enough common prefix.
    """
    max_shift = width - HEAD_BYTES
    bytes_after = contexts.sizes - bytes_before
    padded = np.pad(contexts.values, width)
    anchors = width + contexts.starts + bytes_before
    forward_ranks, forward_lcp = _sort_with_common_prefixes(padded, anchors, width)
    backward_ranks, backward_lcp = _sort_with_common_prefixes(
        padded[::-1], len(padded) - anchors, width
    )

    is_duplicate, is_leader = np.zeros((2, max_shift + 1, len(contexts)), bool)
    for shift in range(max_shift + 1):
        in_bounds = np.flatnonzero(
            (bytes_before >= shift) & (bytes_after >= width - shift)
        )
        forward_groups = np.cumsum(forward_lcp < width - shift)[
            forward_ranks[in_bounds]
        ]
        window_keys = (
            forward_groups << 32
            | np.cumsum(backward_lcp < shift)[backward_ranks[in_bounds]]
        )
        order = np.argsort(window_keys)
        is_boundary = np.append(is_run_start(window_keys[order]), True)
        is_leader[shift, in_bounds[order]] = is_boundary[:-1]
        is_duplicate[shift, in_bounds[order]] = ~(is_boundary[:-1] & is_boundary[1:])
    return is_duplicate, is_leader


def _sort_with_common_prefixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` bytes; return their ranks and the LCP array."""
    prefixes = sliding_window_view(np.ascontiguousarray(data), depth)[starts]
    order = np.argsort(prefixes.view(f"S{depth}").ravel(), kind="stable")
    prefixes = prefixes[order]
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    mismatches = prefixes[1:] != prefixes[:-1]
    return ranks, np.append(
        0, np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), depth)
    )
