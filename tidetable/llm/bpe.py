"""Byte-pair encoding and decoding, using a segment tree to select merges.

The leaves of a word's tree store the merge rank and position of each adjacent pair, and each
internal node stores the minimum of its children. The root is thus the leftmost lowest-rank merge.
A merge updates three leaves, so a word of n symbols takes O(n log n) even in the worst case. The
trees of many words are stored as rows of one array and updated with vectorized operations.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Tokenizer

from tidetable.llm.chunks import ChunkCache
from tidetable.llm.ragged import (
    RaggedArray,
    as_lists,
    as_structs,
    split_by_weight,
    concat_ranges,
)
from tidetable.llm.tasks import map_text_column

# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF_CHARACTER = {byte: byte for byte in _VISIBLE_BYTES} | dict(
    enumerate(sorted(set(range(256)).difference(_VISIBLE_BYTES)), 0x100)
)
_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

_NO_SYMBOL = -1
_NO_RANK = 2**30
_BATCH_BYTES = 4 * 2**20
_SEGMENT_TREE_LEAVES = 2**16
_CHUNKS_PER_BATCH = 30_000


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``token_ids``, matching the ``tokenizers`` library with ``add_special_tokens=False``.

    The file must describe a byte-level BPE; its truncation and padding settings are ignored. Special
    tokens that appear literally in a text are mapped to their ids. Null or empty text has no tokens.
    """
    encoder = TextEncoder(Codec(tokenizer_path))
    return docs.withColumn(
        "token_ids", map_text_column(docs, encoder, "array<int>", _BATCH_BYTES)
    )


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, skipping null and unknown ids."""
    codec = Codec(tokenizer_path)

    @arrow_udf("string")
    def decode_ids(token_ids: pa.Array) -> pa.Array:
        return codec.decode(token_ids)

    return df.withColumn("decoded", decode_ids("token_ids"))


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add both ``token_ids`` and their ``decoded`` text in a single Python UDF pass."""
    codec = Codec(tokenizer_path)
    encoder = TextEncoder(codec)

    def round_trip(texts: RaggedArray) -> pa.Array:
        token_ids = encoder(texts)
        return as_structs(token_ids=token_ids, decoded=codec.decode(token_ids))

    result = map_text_column(
        docs, round_trip, "token_ids array<int>, decoded string", _BATCH_BYTES
    )
    fields = {name: col("token_ids")[name] for name in ("token_ids", "decoded")}
    return docs.withColumn("token_ids", result).withColumns(fields)


class Merges:
    """BPE merge rules, given in priority order as (left, right, merged) symbol ids."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        ranks = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        self._pairs, self._ranks = np.array(
            [*sorted(ranks.items()), (2**62, _NO_RANK)]
        ).T.copy()
        self._merged = np.array([merged for _, _, merged in merges], np.int64)

    def apply(self, words: RaggedArray) -> RaggedArray:
        """Merge the symbols of each word until no merge rule applies."""
        symbols = words.values.copy()
        # Pad each side with an empty leaf so that every symbol has two neighbours.
        depths = np.ceil(np.log2(words.sizes + 2)).astype(int)
        for depth in np.unique(depths).tolist():
            word_indices = np.flatnonzero(depths == depth)
            for batch in split_by_weight(
                np.full(len(word_indices), 1 << depth), _SEGMENT_TREE_LEAVES
            ):
                starts = words.bounds[word_indices[batch]]
                sizes = words.bounds[word_indices[batch] + 1] - starts
                source_indices = concat_ranges(starts, sizes)
                leaves = concat_ranges((np.arange(len(sizes)) << depth) + 1, sizes)
                padded = np.full(len(sizes) << depth, _NO_SYMBOL)
                padded[leaves] = symbols[source_indices]
                self._merge_in_place(padded, depth)
                symbols[source_indices] = padded[leaves]
        return words.holding(symbols).where(symbols != _NO_SYMBOL)

    def _merge_in_place(self, symbols: np.ndarray, depth: int) -> None:
        """Apply merges to words padded to ``2**depth`` symbols; each merge clears its right symbol."""
        positions = np.arange(len(symbols))
        prev_index = positions - 1
        next_index = positions + 1
        trees = _SegmentTrees(self._rank(symbols, np.roll(symbols, -1)), depth)
        active_words = np.arange(len(symbols) >> depth)
        while len(active_words):
            rank, left = trees.least(active_words)
            can_merge = rank < _NO_RANK
            active_words = active_words[can_merge]
            rank = rank[can_merge]
            left = left[can_merge]
            previous = prev_index[left]
            right = next_index[left]
            following = next_index[right]
            merged = self._merged[rank]
            symbols[left], symbols[right] = merged, _NO_SYMBOL
            next_index[left], prev_index[following] = following, left
            pair_starts = np.concatenate([previous, left])
            ranks = self._rank(symbols[pair_starts], symbols[next_index[pair_starts]])
            cleared_ranks = np.full(len(right), _NO_RANK)
            trees.update(
                np.concatenate([pair_starts, right]),
                np.concatenate([ranks, cleared_ranks]),
            )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _NO_RANK)


class _SegmentTrees:
    """Min segment trees over consecutive blocks of ``2**depth`` ranks, stored level by level."""

    def __init__(self, ranks: np.ndarray, depth: int):
        self._levels = [ranks << 32 | np.arange(len(ranks))]
        for _ in range(depth):
            self._levels.append(
                np.minimum(self._levels[-1][::2], self._levels[-1][1::2])
            )

    def least(self, tree_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each tree's minimum rank and the leftmost leaf with that rank."""
        roots = self._levels[-1][tree_indices]
        return roots >> 32, roots & 0xFFFFFFFF

    def update(self, leaves: np.ndarray, ranks: np.ndarray) -> None:
        """Set the ranks of the given leaves and recompute their ancestors."""
        nodes, level = leaves, self._levels[0]
        level[nodes] = ranks << 32 | leaves
        for parent_level in self._levels[1:]:
            minima = np.minimum(level[nodes], level[nodes ^ 1])
            nodes, level = nodes >> 1, parent_level
            level[nodes] = minima


class Codec:
    """A byte-level BPE codec loaded from a ``tokenizer.json``.

    Uses the file's own normalizer and pre-tokenizer, because their Unicode tables differ from
    Python's. Merging and decoding are implemented here.
    """

    def __init__(self, path: str):
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        tokenizer = Tokenizer.from_str(config_json)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        if not self._supports(config):
            raise ValueError(
                f"{path} is not a plain byte-level BPE that splits words at spaces"
            )

        model = config["model"]
        vocabulary = config["model"]["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = Merges(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        )
        self._inner_ids, self._final_ids = np.zeros(
            (2, max(_BYTE_OF_CHARACTER) + 1), np.int32
        )
        for code_point in _BYTE_OF_CHARACTER:
            self._inner_ids[code_point] = vocabulary[chr(code_point)]
            self._final_ids[code_point] = vocabulary[
                chr(code_point) + (model["end_of_word_suffix"] or "")
            ]

        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        self._decodes_bytes = config["decoder"] is not None
        id_to_token = {
            token_id: token
            for token, token_id in (vocabulary | self._special_ids).items()
        }
        token_bytes = [
            self._spell(id_to_token.get(token_id, ""))
            for token_id in range(max(id_to_token) + 1)
        ]
        self._spellings = pa.array(token_bytes, pa.binary())

    def encode(self, texts: list[str]) -> pa.Array:
        """Return the token ids of each text as an Arrow list array."""
        starts = range(0, max(len(texts), 1), _CHUNKS_PER_BATCH)
        return pa.concat_arrays(
            [self._encode(texts[start : start + _CHUNKS_PER_BATCH]) for start in starts]
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text; if no decoder is configured, join its tokens with spaces."""
        sizes = token_ids.value_lengths().fill_null(0)
        ids = RaggedArray.of_sizes(token_ids.flatten().fill_null(-1).to_numpy(), sizes)
        ids = ids.where((ids.values >= 0) & (ids.values < len(self._spellings)))
        tokens = as_lists(self._spellings.take(ids.values), ids.bounds)
        if not self._decodes_bytes:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        texts = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode(self, texts: list[str]) -> pa.Array:
        words, word_offsets, special_ids = [], [0], {}
        for text in texts:
            for segment in self._specials.split(text):
                if segment in self._special_ids:
                    # Use a single-symbol word as a placeholder for the special token.
                    special_ids[len(words)] = self._special_ids[segment]
                    words.append("!")
                else:
                    words += self._words(segment)
            word_offsets.append(len(words))
        code_points = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        symbols = RaggedArray.of_sizes(
            self._inner_ids[code_points], np.fromiter(map(len, words), np.int64)
        )
        last_indices = symbols.bounds[1:] - 1
        symbols.values[last_indices] = self._final_ids[code_points[last_indices]]
        symbols.values[last_indices[list(special_ids)]] = list(special_ids.values())
        merged = self._merges.apply(symbols)
        return RaggedArray(merged.values, merged.bounds[word_offsets]).to_arrow()

    def _words(self, text: str) -> list[str]:
        normalized = (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )
        return [word for word, _ in self._splitter.pre_tokenize_str(normalized)]

    def _spell(self, token: str) -> bytes:
        if self._decodes_bytes and all(
            ord(character) in _BYTE_OF_CHARACTER for character in token
        ):
            return token.translate(_BYTE_OF_CHARACTER).encode("latin-1")
        return token.encode()

    def _supports(self, config: dict) -> bool:
        model = config["model"]
        added_tokens = config["added_tokens"]
        sample_chunks = ["It's", " 12.", " \n", " Two\twords", " end"]
        return (
            model["type"] == "BPE"
            and '"ByteLevel"' in json.dumps(config["pre_tokenizer"])
            and (config["decoder"] is None or config["decoder"]["type"] == "ByteLevel")
            and not any(model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
            and not any(
                token[option]
                for token in added_tokens
                for option in _UNSUPPORTED_TOKEN_OPTIONS
            )
            and not any(" " in token["content"] for token in added_tokens)
            and self._words("".join(sample_chunks))
            == sum(map(self._words, sample_chunks), [])
        )


class TextEncoder:
    """Encodes texts in cached chunks, so that a repeated word is merged only once."""

    def __init__(self, codec: Codec):
        self._memo = ChunkCache(codec.encode)

    def __call__(self, texts: RaggedArray) -> pa.Array:
        # A whitespace run may be pre-tokenized as one word, so only split at a space known to be at
        # the boundary of its run. Whitespace is never visible ASCII and has no lead byte in 0xC3-0xE0.
        data = texts.values
        is_visible = (data > 0x20) & (data < 0x7F)
        is_boundary = np.roll(is_visible, 1) | np.roll(
            is_visible | (data >= 0xC3) & (data <= 0xE0), -1
        )
        last_indices = texts.bounds[1:][texts.sizes > 0] - 1
        is_boundary[last_indices] = False
        chunk_token_ids, text_offsets = self._memo.apply(
            texts, (data == ord(" ")) & is_boundary
        )
        return as_lists(
            chunk_token_ids.values, chunk_token_ids.offsets.to_numpy()[text_offsets]
        )
