"""Remove near-duplicates of earlier lines using an exact set-similarity join.

Implements PPJoin (Xiao et al., WWW 2008). Each line's words are sorted by ascending frequency, and
only lines that share a prefix token are compared. Length, positional and bitmap filters prune
nearly all of these candidate pairs, and the rest are verified against the actual words.

One earlier match is enough to remove a line, so the first pass stops after a few candidates per
line. This avoids generating all pairs within large groups of similar lines. A second, exhaustive
pass handles the lines that stopped early without a verified match.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    dense_rank,
    explode,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tidetable.llm import token_sets
from tidetable.llm.documents import (
    DOC_KEY,
    Store,
    join_results,
    doc_key,
    working_tables,
)
from tidetable.llm.expressions import indices, let
from tidetable.llm.hash_filter import HashFilter
from tidetable.llm.postings import Shard, search_index
from tidetable.llm.ragged import (
    RaggedArray,
    as_structs,
    is_run_start,
    split_by_weight,
    concat_ranges,
)
from tidetable.llm.tasks import map_batches, iter_text_batches
from tidetable.llm.token_sets import SET_KEY, TokenFrequencyOrder, SignatureTable
from tidetable.llm.words import hash_words, split_words
from tidetable.operators.joins import join_lookup
from tidetable.session import materialize

SIMILARITY_PERCENT = 75

# The first pass stops at this many candidates per line in each shard, and keeps the closest few.
_ENOUGH_CANDIDATES, _KEPT_CANDIDATES = 8, 2
_PAIRS_PER_BATCH = 2**16

# Sort key for lines. The hash only breaks ties between documents with the same id.
_LINE_KEY = ["doc_id", "line_no", "text_hash"]
_LINES_SCHEMA = (
    "doc_id bigint, text_hash bigint, line_no int, set_key_1 bigint, set_key_2 bigint, size int, "
    "prefix array<int>, signature array<bigint>"
)
_CANDIDATES_SCHEMA = "line_id bigint, partner_id bigint, distance bigint"
# Distance of a placeholder row indicating that a truncated search may have missed candidates.
_MORE_CANDIDATES_SENTINEL = 2**62

_Verifier = Callable[[DataFrame], DataFrame]


def remove_similar_lines(
    docs: DataFrame, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Remove lines from ``text`` with at least ``percent`` Jaccard similarity to an earlier line.

    Text is split on line feeds, and lines are compared as sets of whitespace-separated words with
    ASCII letters lowercased. Lines are ordered by ``doc_id`` (nulls first), then by line number,
    and a removed line still counts as an earlier match. ``removed_lines`` holds the zero-based
    line numbers. Lines with no words are kept and null text stays null. Rows with the same id and
    text are treated as one document and get the same result.
    """
    rarity = TokenFrequencyOrder(docs, hash_words)
    with working_tables(docs.sparkSession, "line-dedup") as store:
        extract_features = partial(_extract_line_features, rarity, percent)
        features = map_batches(
            docs.select(*doc_key(), "text"), extract_features, _LINES_SCHEMA
        )
        lines = store(features.withColumn("line_id", monotonically_increasing_id()))
        distinct_lines, duplicates = _split_exact_duplicates(lines, store)
        verify = partial(_verify_candidates, docs, lines, percent, store)
        removed = duplicates.unionByName(
            _find_similar_lines(distinct_lines, percent, verify, store)
        )
        line_numbers = sort_array(collect_set("line_no")).alias("removed_lines")
        removed = materialize(removed.groupBy(DOC_KEY).agg(line_numbers))

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(indices(lines), "removed_lines")
        return array_join(
            transform(remaining_indices, lambda line_no: lines[line_no]), "\n"
        )

    cleaned_text = when(
        isnotnull("removed_lines"), let(split("text", "\n"), join_remaining_lines)
    )
    return join_results(docs, removed).withColumns(
        {
            "text": coalesce(cleaned_text, "text"),
            "removed_lines": coalesce("removed_lines", array()),
        }
    )


def _extract_line_features(
    rarity: TokenFrequencyOrder, percent: int, batch: pa.RecordBatch
) -> Iterator[pa.StructArray]:
    """Yield the line key, set key, size, prefix and signature of every non-blank line."""
    for rows, texts in iter_text_batches(batch["text"]):
        newlines = np.flatnonzero(texts.values == ord("\n"))
        line_counts = np.diff(newlines.searchsorted(texts.bounds)) + 1
        words = hash_words(
            RaggedArray(
                texts.values, np.sort(np.concatenate([texts.bounds, newlines + 1]))
            )
        )
        has_words = words.sizes > 0
        sets = rarity.sorted_sets(
            RaggedArray.of_sizes(words.values, words.sizes[has_words])
        )
        doc_indices = np.repeat(np.arange(rows.start, rows.stop), line_counts)[
            has_words
        ]
        prefixes = token_sets.extract_prefixes(sets, percent)
        yield as_structs(
            **{name: batch[name].take(doc_indices) for name in DOC_KEY},
            line_no=concat_ranges(0, line_counts)[has_words].astype(np.int32),
            **token_sets.compute_set_keys(sets),
            size=sets.sizes.astype(np.int32),
            prefix=prefixes.holding(prefixes.values.astype(np.int32)),
            signature=token_sets.compute_signatures(sets),
        )


def _split_exact_duplicates(
    lines: DataFrame, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the first line for each distinct word set, and the line keys of its duplicates."""
    first_line = F.min(struct(struct(*_LINE_KEY).alias("place"), "line_id")).alias(
        "first"
    )
    groups = lines.groupBy(SET_KEY).agg(first_line, count("*").alias("n"))
    joined = join_lookup(lines, store(groups.where("n > 1").drop("n")), SET_KEY, "left")
    distinct_lines = joined.where("first IS NULL OR first.line_id = line_id")
    return distinct_lines, joined.where(struct(*_LINE_KEY) > col("first.place")).select(
        _LINE_KEY
    )


def _find_similar_lines(
    lines: DataFrame, percent: int, verify: _Verifier, store: Store
) -> DataFrame:
    """Return the keys of the lines that are similar to an earlier line in ``lines``."""

    def to_index_entries(flagged_lines: DataFrame) -> DataFrame:
        order_cols = [f"nvl(doc_id, {-(2**63)}) AS doc_id", "line_no"]
        return flagged_lines.selectExpr(
            "line_id set_id", "size", "prefix", "is_open", *order_cols, "signature"
        )

    all_entries = to_index_entries(lines.withColumn("is_open", lit(True)))
    search_top = partial(_generate_top_candidates, percent)
    candidates = search_index(
        all_entries, percent, search_top, _CANDIDATES_SCHEMA, across_lanes=False
    )
    rank = dense_rank().over(
        Window.partitionBy("line_id").orderBy("distance", "partner_id")
    )
    is_overflow = (col("rank") > _KEPT_CANDIDATES) | (
        col("distance") == _MORE_CANDIDATES_SENTINEL
    )
    top_candidates = candidates.withColumn("rank", rank).where(
        col("rank") <= _KEPT_CANDIDATES + 1
    )
    candidates = store(top_candidates.distinct())
    matched = store(verify(candidates.where(~is_overflow)))

    unresolved = candidates.where(is_overflow).join(matched, "line_id", "left_anti")
    unresolved = store(unresolved.selectExpr("line_id", "true AS is_open").distinct())
    if not unresolved.isEmpty():
        flagged_lines = join_lookup(lines, unresolved, ["line_id"], "left").fillna(
            {"is_open": False}
        )
        token_filter = HashFilter(
            flagged_lines.where("is_open").select(explode("prefix"))
        )
        search_all = partial(_generate_all_candidates, percent)
        candidates = search_index(
            to_index_entries(flagged_lines),
            percent,
            search_all,
            _CANDIDATES_SCHEMA,
            among=token_filter,
        )
        matched = matched.union(verify(store(candidates.distinct())))
    return matched.select("place.*")


def _verify_candidates(
    docs: DataFrame, lines: DataFrame, percent: int, store: Store, candidates: DataFrame
) -> DataFrame:
    """Verify candidate pairs against their text; return ``line_id`` and ``place`` for each match."""
    line_ids = candidates.select(
        explode(array("line_id", "partner_id")).alias("line_id")
    )
    lines_by_doc = join_lookup(lines, line_ids, ["line_id"], "left_semi").groupBy(
        DOC_KEY
    )
    lines_by_doc = store(
        lines_by_doc.agg(collect_list(struct("line_id", "line_no")).alias("wanted"))
    )

    def add_line_text(texts: Column) -> Column:
        return transform(
            "wanted", lambda line: line.withField("line", texts[line.line_no])
        )

    texts = store(
        join_results(docs.select("doc_id", "text"), lines_by_doc, "inner")
        .select(*doc_key(), let(split("text", "\n"), add_line_text).alias("wanted"))
        .select(*DOC_KEY, inline("wanted"))
        .select("line_id", struct(*_LINE_KEY).alias("place"), "line")
    ).hint("merge")
    partners = texts.toDF("partner_id", "partner_place", "partner_line")
    pairs = candidates.join(partners, "partner_id").join(texts, "line_id")

    def are_similar(sets: Column) -> Column:
        overlap = size(array_intersect(sets[0], sets[1]))
        return token_sets.is_similar(overlap, size(sets[0]) + size(sets[1]), percent)

    sets = array(
        *(array_distinct(split_words(col(name))) for name in ("line", "partner_line"))
    )
    matches = pairs.where(
        (col("partner_place") < col("place")) & let(sets, are_similar)
    )
    return matches.select("line_id", "place")


class _PostingListScanner:
    """Scans the posting lists of each ``is_open`` line in a shard, in exponentially growing chunks."""

    def __init__(self, shard: Shard, percent: int):
        self._percent = percent
        self._set_sizes = shard.sets["size"]
        self._signatures = SignatureTable(shard.sets["signature"], self._set_sizes)
        token_keys = shard.tokens.astype(np.int64) << 32
        order = np.argsort(token_keys | shard.sizes)
        token_keys = token_keys[order]
        self._lines = shard.owners[order]
        self._sizes = shard.sizes[order]
        self._reaches = shard.reaches[order]
        doc_ranks = np.unique(shard.sets["doc_id"], return_inverse=True)[1]
        self._places = (doc_ranks << 32 | shard.sets["line_no"])[self._lines]

        # Posting lists are sorted by set size, so the length and positional filters select a range.
        sort_keys = token_keys | self._sizes
        self._next = sort_keys.searchsorted(
            token_keys | token_sets.min_overlap(self._sizes, percent)
        )
        self._end = sort_keys.searchsorted(token_keys | self._reaches, "right")
        self.is_open = shard.sets["is_open"].copy()

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (lines, candidates, distances) until every line is closed or fully scanned."""
        active = np.arange(len(self._lines))
        for chunk_size in (16 * 4**power for power in itertools.count()):
            has_more = self._next[active] < self._end[active]
            active = active[has_more & self.is_open[self._lines[active]]]
            if not len(active):
                return
            scan_counts = np.minimum(self._end[active] - self._next[active], chunk_size)
            for batch in split_by_weight(scan_counts, _PAIRS_PER_BATCH):
                yield self._filter(active[batch], scan_counts[batch])
            self._next[active] += scan_counts

    def _filter(self, postings: np.ndarray, scan_counts: np.ndarray) -> tuple:
        probe = np.repeat(postings, scan_counts)
        candidate = concat_ranges(self._next[postings], scan_counts)
        is_earlier = (self._places[candidate] <= self._places[probe]) & (
            candidate != probe
        )
        eligible = np.flatnonzero(
            is_earlier & (self._reaches[candidate] >= self._sizes[probe])
        )
        lines = self._lines[probe[eligible]]
        partners = self._lines[candidate[eligible]]
        distances = self._signatures.distance(lines, partners)
        size_sums = self._set_sizes[lines] + self._set_sizes[partners]
        may_match = token_sets.may_be_similar(distances, size_sums, self._percent) & (
            lines != partners
        )
        return lines[may_match], partners[may_match], distances[may_match]


def _generate_all_candidates(percent: int, shard: Shard) -> Iterator[pa.StructArray]:
    ids = shard.sets["set_id"]
    for lines, partners, distances in _PostingListScanner(shard, percent):
        yield as_structs(
            line_id=ids[lines], partner_id=ids[partners], distance=distances
        )


def _generate_top_candidates(percent: int, shard: Shard) -> Iterator[pa.StructArray]:
    """Yield each line's closest candidates, plus ``_MORE_CANDIDATES_SENTINEL`` if it may have more."""
    ids = shard.sets["set_id"]
    scanner = _PostingListScanner(shard, percent)
    candidate_counts = np.zeros(len(ids), int)
    pairs = [np.zeros((3, 0), int)]
    for lines, partners, distances in scanner:
        pairs.append(np.stack([partners, distances, lines]))
        np.add.at(candidate_counts, lines, 1)
        scanner.is_open[lines] = candidate_counts[lines] < _ENOUGH_CANDIDATES

    pairs = np.hstack(pairs)
    pairs = pairs[:, np.lexsort(pairs)]
    partners, distances, lines = pairs[:, is_run_start(*pairs)]
    is_top_k = np.arange(len(lines)) - lines.searchsorted(lines) < _KEPT_CANDIDATES
    candidates = as_structs(
        line_id=ids[lines], partner_id=ids[partners], distance=distances
    )
    yield candidates.filter(is_top_k)

    scanner.is_open[lines[~is_top_k]] = False
    truncated = ids[~(scanner.is_open & shard.is_whole)]
    yield as_structs(
        line_id=truncated,
        partner_id=truncated,
        distance=np.full(len(truncated), _MORE_CANDIDATES_SENTINEL),
    )
