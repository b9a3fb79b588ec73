"""Detect benchmark contamination by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

A window is a sequence of words that counts as contamination when matched. Its fingerprint is the
minimum hash of its k-grams, which adjacent windows usually share. Equal windows have equal
fingerprints, so joining documents and benchmark items on fingerprint has no false negatives. Each
candidate match is then expanded to its full windows, which are compared word by word.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    flatten,
    inline,
    least,
    lit,
    sort_array,
)

from tidetable.llm.documents import DOC_KEY, join_results, doc_key
from tidetable.llm.hash_filter import HashFilter
from tidetable.llm.ragged import (
    RaggedArray,
    as_lists,
    as_structs,
    is_run_start,
    concat_ranges,
    sliding_argmin,
)
from tidetable.llm.tasks import map_text_column
from tidetable.llm.words import NON_ALPHANUMERIC, hash_grams, hash_words, mix64
from tidetable.operators.joins import join_lookup
from tidetable.session import materialize

WINDOW_WORDS = 10
GRAM_WORDS = 5

# Each entry has a fingerprint, its window ``width``, and the ``words`` its windows cover from ``start``.
_FINGERPRINTS_SCHEMA = (
    "array<struct<fingerprint: bigint, width: int, start: int, words: array<bigint>>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words`` and ``item_ids`` for each document.

    Words are runs of ASCII letters, digits and other scripts, with A to Z lowercased. Any
    ``window_words`` consecutive words of a ``benchmark`` item (``item_id``, ``text``) form a
    window; a shorter item is a single window. ``hit_words`` holds the zero-based positions of words
    inside a matched window, and ``item_ids`` the distinct ids of the matched items. An item without
    words matches nothing; one with a null id contributes to ``hit_words`` but not to ``item_ids``.
    """
    scanned, hits = _scan(docs, benchmark, window_words, gram_words)
    joined = join_lookup(
        scanned.select(*DOC_KEY, "n_words"), hits, DOC_KEY, "left", null_safe=True
    )
    hit_columns = (
        coalesce(name, array()).alias(name) for name in ("hit_words", "item_ids")
    )
    return joined.select("doc_id", "n_words", *hit_columns)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Drop documents in which ``find_contamination`` finds a match, preserving all columns."""
    _, hits = _scan(docs, benchmark, window_words, gram_words)
    return join_results(docs, hits.select(DOC_KEY), "left_anti")


def winnow(
    words: RaggedArray, width: int, gram_words: int, among: HashFilter | None = None
) -> pa.Array:
    """Return the fingerprints of each text's ``width``-word windows, optionally filtered by ``among``."""
    gram_words = min(gram_words, width)
    grams = hash_grams(words, gram_words)
    window_counts = np.maximum(words.sizes - width + 1, 0)
    window_starts = concat_ranges(grams.starts, window_counts)
    min_indices = sliding_argmin(grams.values, width - gram_words + 1)[window_starts]

    run_starts = np.flatnonzero(is_run_start(min_indices))
    run_lengths = np.diff(run_starts, append=len(min_indices))
    fingerprints = mix64(grams.values[min_indices[run_starts]], seed=width)
    if among is not None:
        mask = among.may_hold(fingerprints)
        run_starts = run_starts[mask]
        run_lengths = run_lengths[mask]
        fingerprints = fingerprints[mask]

    text_indices = np.searchsorted(grams.bounds, window_starts[run_starts], "right") - 1
    starts = window_starts[run_starts] - grams.bounds[text_indices]
    entries = as_structs(
        fingerprint=fingerprints,
        width=np.full(len(starts), width, np.int32),
        start=starts.astype(np.int32),
        words=words.cut(words.bounds[text_indices] + starts, run_lengths + width - 1),
    )
    return as_lists(entries, np.searchsorted(text_indices, np.arange(len(words) + 1)))


def _scan(
    docs: DataFrame, benchmark: DataFrame, window_words: int, gram_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return the word counts of all documents and the hits of the contaminated ones."""
    all_widths = range(1, window_words + 1)
    item_fingerprints = materialize(
        _add_winnowed_fingerprints(benchmark, ["item_id"], all_widths, gram_words)
        .select("item_id", "n_words", inline("fingerprints"))
        .where(col("width") == least("n_words", lit(window_words)))
    )
    widths = [
        width for (width,) in item_fingerprints.select("width").distinct().collect()
    ] or [window_words]
    # A fixed-size filter prunes almost all corpus fingerprints before the join.
    benchmark_filter = HashFilter(item_fingerprints.select("fingerprint"))
    scanned = materialize(
        _add_winnowed_fingerprints(
            docs, doc_key(), widths, gram_words, benchmark_filter
        )
    )

    candidates = join_lookup(
        scanned.select(*DOC_KEY, inline("fingerprints")),
        item_fingerprints.select("fingerprint"),
        ["fingerprint"],
        "left_semi",
    )
    item_windows = materialize(
        _windows(item_fingerprints).select("words", "item_id").distinct()
    )
    matches = join_lookup(_windows(candidates), item_windows, ["words"])
    hit_ranges = collect_set(expr("sequence(start, start + width - 1)"))
    hits = matches.groupBy(DOC_KEY).agg(
        sort_array(array_distinct(flatten(hit_ranges))).alias("hit_words"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    return scanned, materialize(hits)


def _add_winnowed_fingerprints(
    df: DataFrame,
    keys: Sequence,
    widths: Sequence[int],
    gram_words: int,
    among: HashFilter | None = None,
) -> DataFrame:
    def winnow_texts(texts: RaggedArray) -> pa.Array:
        words = hash_words(texts, NON_ALPHANUMERIC)
        fingerprints_by_width = {
            f"of_{width}": winnow(words, width, gram_words, among) for width in widths
        }
        return as_structs(n_words=words.sizes, **fingerprints_by_width)

    fields = ", ".join(f"of_{width} {_FINGERPRINTS_SCHEMA}" for width in widths)
    winnowed = df.select(
        *keys, map_text_column(df, winnow_texts, f"n_words bigint, {fields}").alias("f")
    )
    fingerprints = concat(*(f"f.of_{width}" for width in widths)).alias("fingerprints")
    return winnowed.select("*", "f.n_words", fingerprints).drop("f")


def _windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per window, with that window's start and words."""
    exploded = fingerprints.selectExpr(
        "*", "explode(sequence(0, size(words) - width)) AS shift"
    )
    return exploded.withColumns(
        {
            "start": expr("start + shift"),
            "words": expr("slice(words, shift + 1, width)"),
        }
    )
