"""Tokenize batches of text into 64-bit hashes of words and word n-grams."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all, translate

from tidetable.llm.ragged import RaggedArray, concat_ranges

# Word separators: ASCII whitespace, or every non-alphanumeric ASCII byte.
WHITE_SPACE = string.whitespace.encode()
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_PREFIX_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash 64-bit values with the SplitMix64 mixer; each seed gives a different bijection."""
    mixed = values + np.uint64((seed + 1) * int(_GOLDEN_GAMMA) % 2**64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """View the eight bytes at each offset as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def normalize_text(texts: RaggedArray, separators: bytes) -> RaggedArray:
    """Lowercase ASCII letters and replace every separator with a space."""
    table = (
        bytes(range(256))
        .translate(bytes.maketrans(separators, b" " * len(separators)))
        .lower()
    )
    return texts.holding(
        np.frombuffer(texts.values.tobytes().translate(table), np.uint8)
    )


def find_words(normalized: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's word start offsets in the batch, and a flat array of word lengths."""
    in_word = normalized.values != ord(" ")
    joined = np.zeros(len(in_word) + 1, bool)
    joined[1:-1] = in_word[1:] & in_word[:-1]
    joined[normalized.bounds] = False
    starts = np.flatnonzero(in_word > joined[:-1])
    ends = np.flatnonzero(in_word > joined[1:])
    return (
        RaggedArray(starts, np.searchsorted(starts, normalized.bounds)),
        ends + 1 - starts,
    )


def hash_words(texts: RaggedArray, separators: bytes = WHITE_SPACE) -> RaggedArray:
    """Hash the words of each text in order, ignoring ASCII case."""
    normalized = normalize_text(texts, separators)
    starts, lengths = find_words(normalized)
    blocks = sliding_uint64_view(normalized.values)
    hashes = mix64(blocks[starts.values] & _PREFIX_MASKS[np.minimum(lengths, 8)])

    long_words = np.flatnonzero(lengths > 8)
    block_counts = (lengths[long_words] - 1) >> 3
    word_idx = np.repeat(long_words, block_counts)
    offsets = 8 * concat_ranges(1, block_counts)
    tail_blocks = blocks[starts.values[word_idx] + offsets]
    tail_blocks &= _PREFIX_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
    np.add.at(hashes, word_idx, mix64(mix64(tail_blocks) + offsets.view(np.uint64)))
    return starts.holding(hashes + lengths.view(np.uint64) * _GOLDEN_GAMMA)


def extract_word_prefixes(
    texts: RaggedArray, separators: bytes, sizes: Sequence[int]
) -> list[RaggedArray]:
    """Return every word's prefix packed into a uint64, for each size of up to eight bytes."""
    normalized = normalize_text(texts, separators)
    starts, lengths = find_words(normalized)
    prefixes = (
        sliding_uint64_view(normalized.values)[starts.values]
        & _PREFIX_MASKS[np.minimum(lengths, 8)]
    )
    return [starts.holding(prefixes & _PREFIX_MASKS[size]) for size in sizes]


def split_words(text: Column) -> Column:
    """Split text on whitespace into an array of words, matching ``hash_words`` tokenization."""
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(r"\S+"), 0)


def hash_grams(words: RaggedArray, size: int, step: int = 1) -> RaggedArray:
    """Hash each text's n-grams of ``size`` words; a ``step`` above 1 produces skip-grams."""
    max_offset = (size - 1) * step
    count = max(len(words.values) - max_offset, 0)
    hashes = words.values[:count].copy()
    for offset in range(step, max_offset + 1, step):
        hashes *= _GOLDEN_GAMMA
        hashes += words.values[offset : offset + count]
    gram_counts = np.maximum(words.sizes - max_offset, 0)
    return RaggedArray.of_sizes(
        hashes[concat_ranges(words.starts, gram_counts)], gram_counts
    )


def hash_shingles(words: RaggedArray, size: int) -> RaggedArray:
    """Hash every shingle of ``size`` words; shorter non-empty texts are padded to one shingle."""
    pad_sizes = np.where(words.sizes > 0, np.maximum(size - words.sizes, 0), 0)
    padded = np.insert(words.values, np.repeat(words.bounds[1:], pad_sizes), 0)
    return hash_grams(RaggedArray.of_sizes(padded, words.sizes + pad_sizes), size)
