"""Order MinHash document fingerprints (Marçais et al., 2019) using built-in Spark functions.

Each k-mer of words is tagged with its occurrence number, so repetition counts. Each signature slot
takes the few tagged k-mers with the smallest hashes, sorts them back into text order and hashes
that tuple. Two texts therefore match in a slot only if they have the same k-mers in the same
order, so the fraction of matching slots reflects edit distance and not just shared content.

The slots partition the range of a single hash function, so each text needs only two sorts
regardless of the number of slots.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    xxhash64,
)

from tidetable.llm.expressions import let

KMER_WORDS = 2
TUPLE_KMERS = 2
SLOT_BITS = 6

# Matches a word and its trailing space. Long words and scripts without spaces are split into chunks.
_WORD = r"\S{1,16}+\s?|\s"
# A k-mer is packed into a bigint: its hash in the high 32 bits and its position in the low 32 bits.
_LOW_32_MASK = 2**32 - 1


def add_fingerprints(docs: DataFrame) -> DataFrame:
    """Add ``signature``, for use with ``signature_similarity``, and its hex encoding ``fingerprint``."""
    with_signature = docs.withColumn("signature", signature(col("text")))
    return with_signature.withColumn("fingerprint", to_hex(col("signature")))


def signature(
    text: Column, kmer_words: int = KMER_WORDS, tuple_kmers: int = TUPLE_KMERS
) -> Column:
    """Return the signature of a whole text, with one integer per non-empty slot.

    A text shorter than a k-mer, even an empty one, is a single k-mer; null is treated as empty.
    Equal texts have equal signatures.
    """

    def build_kmers(words: Column) -> Column:
        def hash_kmer(index: Column) -> Column:
            next_words = (get(words, index + offset) for offset in range(1, kmer_words))
            return _pack(xxhash64(get(words, index), *next_words), index)

        last = greatest(size(words) - kmer_words, lit(0))
        return transform(sequence(lit(0), last), hash_kmer)

    def build_slots(kmers: Column) -> Column:
        def hash_slot(sorted_kmers: Column, first: Column, last: Column) -> Column:
            lowest_ranks = sequence(first, least(last, first + (tuple_kmers - 1)))
            positions = sort_array(
                transform(lowest_ranks, lambda rank: _position(sorted_kmers[rank]))
            )
            ordered_hashes = transform(
                positions, lambda index: shiftright(kmers[index], 32)
            )
            slot_id = shiftright(sorted_kmers[first], 64 - SLOT_BITS).cast("int")
            tuple_hash = shiftrightunsigned(F.hash(ordered_hashes), SLOT_BITS)
            return shiftleft(slot_id, 32 - SLOT_BITS).bitwiseOR(tuple_hash)

        return _map_sorted_runs(
            flatten(_map_sorted_runs(kmers, 32, _hash_occurrences)),
            SLOT_BITS,
            hash_slot,
        )

    words = regexp_extract_all(coalesce(text, lit("")), lit(_WORD), 0)
    return let(let(words, build_kmers), build_slots)


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching slots among those that are non-empty in either signature."""
    slot_ids = transform(
        concat(left, right), lambda slot: shiftright(slot, 32 - SLOT_BITS)
    )
    return size(array_intersect(left, right)) / size(array_distinct(slot_ids))


def to_hex(slots: Column) -> Column:
    """Encode a signature as a string of eight hexadecimal digits per slot."""
    unsigned = transform(
        slots, lambda slot: slot.cast("bigint").bitwiseAND(_LOW_32_MASK)
    )
    return lower(array_join(transform(unsigned, lambda n: lpad(F.hex(n), 8, "0")), ""))


def _hash_occurrences(kmers: Column, first: Column, last: Column) -> Column:
    """Rehash each occurrence of a k-mer together with its occurrence number."""
    return transform(
        sequence(first, last),
        lambda index, occurrence: _pack(
            xxhash64(shiftright(kmers[index], 32), occurrence), _position(kmers[index])
        ),
    )


def _map_sorted_runs(
    values: Column, prefix_bits: int, func: Callable[[Column, Column, Column], Column]
) -> Column:
    """Sort values and return ``func(sorted, first, last)`` for each run with equal high bits."""

    def process_sorted(sorted_values: Column) -> Column:
        def is_run_end(i: Column) -> Column:
            diff = shiftright(
                sorted_values[i].bitwiseXOR(get(sorted_values, i + 1)), 64 - prefix_bits
            )
            return ~diff.eqNullSafe(0)

        def map_runs(run_ends: Column) -> Column:
            def apply_to_run(last: Column, run_index: Column) -> Column:
                return func(
                    sorted_values,
                    coalesce(get(run_ends, run_index - 1) + 1, lit(0)),
                    last,
                )

            return transform(run_ends, apply_to_run)

        return let(
            F.filter(sequence(lit(0), size(sorted_values) - 1), is_run_end), map_runs
        )

    return let(sort_array(values), process_sorted)


def _pack(hash_value: Column, position: Column) -> Column:
    return hash_value.bitwiseAND(~_LOW_32_MASK).bitwiseOR(position)


def _position(packed: Column) -> Column:
    return packed.bitwiseAND(_LOW_32_MASK)
