"""Count the tokens a unigram tokenizer would produce, without materializing them.

An Aho-Corasick automaton finds every vocabulary piece in a word, ordered by end position. The
Viterbi pass needs no back pointers, since each position stores the token count of its best path.
"""

from __future__ import annotations

import heapq
import json
import math
from collections.abc import Mapping
from operator import itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tidetable.llm.chunks import ChunkCache
from tidetable.llm.ragged import RaggedArray
from tidetable.llm.tasks import map_text_column

# The unigram space marker, and how far an unknown character scores below the lowest-scoring piece.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0

_BATCH_BYTES = 4 * 2**20


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text (0 for null or empty text)."""
    cache = ChunkCache(
        lambda chunks: pa.array(map(vocabulary.count, chunks), pa.int64())
    )

    def count_batch(texts: RaggedArray) -> pa.Array:
        counts, bounds = cache.apply(texts, texts.values == ord(" "))
        return pa.array(RaggedArray(counts.to_numpy(), bounds).reduce(np.add))

    return docs.withColumn(
        "n_tokens", map_text_column(docs, count_batch, "bigint", _BATCH_BYTES)
    )


class UnigramVocabulary:
    """A scored vocabulary that matches the ``tokenizers`` library's Unigram and Metaspace.

    Text is not normalized. A word starts at every space and at the start of the text. Scores are
    summed in double precision, and ties go to the path with the longer last piece.
    Out-of-vocabulary characters count as one token per byte with ``byte_fallback``; otherwise
    each consecutive run of them counts as one token.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._byte_fallback = byte_fallback
        self._alphabet = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown = (1, min(scores.values()) - UNKNOWN_PENALTY, False)
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, True))
        self._automaton.make_automaton()

    @classmethod
    def load(cls, path: str) -> UnigramVocabulary:
        """Load pieces and scores from a Unigram ``tokenizer.json`` or a SentencePiece model.

        BPE models are also segmented with Viterbi, so their counts reflect the best-scoring
        path rather than the model's merge rules.
        """
        if path.endswith(".json"):
            model = json.loads(Path(path).read_text(encoding="utf-8"))["model"]
            if model["type"] != "Unigram":
                raise ValueError(f"{path} has no scored pieces")
            return cls(dict(model["vocab"]), model.get("byte_fallback", False))
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = [i for i in ids if not any(check(i) for check in reserved_checks)]
        scores = {model.id_to_piece(i): model.get_score(i) for i in normal_ids}
        return cls(scores, any(map(model.is_byte, ids)))

    def count(self, text: str) -> int:
        """Return the number of tokens in a text."""
        words = (
            text.replace(SPACE_MARK, " ").removeprefix(" ").split(" ") if text else []
        )
        return sum([self._count_word(SPACE_MARK + word) for word in words])

    def _count_word(self, word: str) -> int:
        # Matches are ordered by end position, then longest first. Tie-breaking relies on this.
        matches = self._automaton.iter(word)
        if not self._alphabet.issuperset(word):
            unknown_positions = (
                pos for pos, char in enumerate(word) if char not in self._alphabet
            )
            unknown_matches = ((pos, self._unknown) for pos in unknown_positions)
            matches = heapq.merge(matches, unknown_matches, key=itemgetter(0))

        # Index i holds the best path ending at character i; index -1 holds the empty path.
        best_scores = [-math.inf] * len(word) + [0.0]
        counts = [0] * len(best_scores)
        last_unknown_pos = None
        for end, (length, score, is_piece) in matches:
            score += best_scores[end - length]
            if score > best_scores[end]:
                n_tokens = 1
                if not is_piece:
                    is_run_start = last_unknown_pos != end - 1
                    n_tokens = (
                        len(word[end].encode())
                        if self._byte_fallback
                        else int(is_run_start)
                    )
                    last_unknown_pos = end
                best_scores[end], counts[end] = score, counts[end - length] + n_tokens
        return counts[-2]
