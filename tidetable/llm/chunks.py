"""Cache per-word tokenizer results so that a task processes each distinct word once."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidetable.llm.ragged import RaggedArray

MAX_CACHE_BYTES = 24 * 2**20


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class ChunkCache:
    """Applies a function to text chunks and memoizes the results in a size-bounded cache."""

    def __init__(self, compute: Callable[[list[str]], pa.Array]):
        self._compute = compute
        self._forget()

    def apply(
        self, texts: RaggedArray, split_mask: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Split texts before the flagged bytes; return per-chunk results and per-text chunk offsets."""
        is_boundary = np.append(split_mask, True)
        is_boundary[texts.bounds] = True
        offsets = np.flatnonzero(is_boundary)
        encoded = RaggedArray(texts.values, offsets).to_binary().dictionary_encode()
        results = self._look_up(encoded.dictionary).take(encoded.indices)
        return results, np.searchsorted(offsets, texts.bounds)

    def _look_up(self, distinct_chunks: pa.Array) -> pa.Array:
        if self._chunks.nbytes + self._answers.nbytes > MAX_CACHE_BYTES:
            self._forget()
        indices = (
            pc.index_in(distinct_chunks, self._chunks).fill_null(-1).to_numpy().copy()
        )
        cache_misses = distinct_chunks.filter(indices < 0)
        indices[indices < 0] = len(self._chunks) + np.arange(len(cache_misses))
        results = self._compute(
            [chunk.decode(errors="replace") for chunk in cache_misses.to_numpy(False)]
        )
        self._chunks = pa.concat_arrays([self._chunks, cache_misses])
        self._answers = pa.concat_arrays([self._answers, results])
        return self._answers.take(indices)

    def _forget(self) -> None:
        self._chunks = pa.array([], pa.binary())
        self._answers = self._compute([])
