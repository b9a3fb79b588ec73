"""Test Order MinHash against a reference implementation and check its sensitivity to changes."""

import random
import re
import struct
from collections import Counter, defaultdict

import xxhash
from pyspark.sql.functions import col, lit, nvl

from tests.compare import get_physical_plan, collect_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    apply_random_edits,
    sample_words,
    add_placeholder_columns,
)
from tidetable.llm.fingerprints import add_fingerprints, signature_similarity, signature
from tidetable.session import create_local_dataframe


def xxhash64_high_bits(*fields):
    """Return the upper 32 bits of Spark's xxhash64 of ``fields`` as a signed integer."""
    seed = 42
    for field in fields:
        seed = xxhash.xxh64_intdigest(field, seed)
    return struct.unpack("<ii", struct.pack("<Q", seed))[1]


def plain_slots(text):
    words = [
        word.encode() for word in re.findall(r"\S{1,16}\s?|\s", text or "", re.ASCII)
    ]
    kmer_counts, slots = Counter(), defaultdict(list)
    for i in range(max(len(words) - 1, 1)):
        kmer = xxhash64_high_bits(*words[i : i + 2])
        rank = xxhash64_high_bits(
            struct.pack("<q", kmer), struct.pack("<i", kmer_counts[kmer])
        )
        kmer_counts[kmer] += 1
        slots[rank >> 26].append((rank, i, kmer))
    min_entries = {slot: sorted(entries)[:2] for slot, entries in slots.items()}
    return {
        slot: [x[2] for x in sorted(entries, key=lambda x: x[1])]
        for slot, entries in min_entries.items()
    }


def compute_similarities(spark, pairs):
    pairs_df = create_local_dataframe(spark, pairs, "a string, b string")
    signatures_df = pairs_df.select(
        signature(col("a")).alias("a"), signature(col("b")).alias("b")
    )
    return [
        value
        for (value,) in collect_rows(
            signatures_df.select(signature_similarity(col("a"), col("b")))
        )
    ]


def test_similarity_matches_reference_implementation(spark):
    rng = random.Random(0)
    texts = [
        sample_words(rng, size, vocab_size)
        for size in (1, 30, 900)
        for vocab_size in (4, 999)
    ]
    pairs = [
        (" ".join(words), " ".join(apply_random_edits(rng, words, 9)))
        for words in texts
    ]
    pairs += [(text, f"{text} more") for _, text in EDGE_CASE_DOCUMENTS]
    expected = []
    for left, right in (map(plain_slots, pair) for pair in pairs):
        expected.append(
            sum(left[slot] == right.get(slot) for slot in left) / len(left | right)
        )
    assert compute_similarities(spark, pairs) == expected


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    rng = random.Random(1)
    words = LONG_TEXT.split()[:4_000]
    blocks = [words[i : i + 200] for i in range(0, 4_000, 200)]
    variants = [
        words,
        apply_random_edits(rng, words, 100),
        apply_random_edits(rng, words, 1_000),
        sample_words(rng, 4_000),
        sum(reversed(blocks), []),
        words * 4,
    ]
    pairs = [(" ".join(words), " ".join(variant)) for variant in variants]
    identical, few_edits, many_edits, unrelated, reordered, repeated = (
        compute_similarities(spark, pairs)
    )
    assert 1 == identical >= few_edits > 0.8 > many_edits > 0.2 > unrelated == 0
    assert reordered < 0.25 and repeated < 0.25


def test_fingerprints_edge_case_documents_without_python_udfs(spark):
    docs = add_placeholder_columns(
        documents(spark, EDGE_CASE_DOCUMENTS), "signature", "fingerprint"
    )
    fingerprinted_df = add_fingerprints(docs)
    assert "Python" not in get_physical_plan(fingerprinted_df)
    rows = collect_rows(fingerprinted_df.select(nvl("text", lit("")), "fingerprint"))
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    assert (
        len(set(rows))
        == len({text for text, _ in rows})
        == len({fingerprint for _, fingerprint in rows})
    )
    assert all(
        re.fullmatch("([0-9a-f]{8}){1,64}", fingerprint) for _, fingerprint in rows
    )
    assert add_fingerprints(docs.limit(0)).count() == 0
