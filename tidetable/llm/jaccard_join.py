"""Cluster documents with an exact Jaccard self-join on word shingles, using set-relation skipping.

Identical shingle sets are deduplicated before the join. A remaining set that is similar to a
*pivot* set becomes its *follower*: it is linked to the pivot and delta-encoded against it. A pivot
and its followers are indexed together as one *family*, and the followers' overlaps are derived from
the pivot's. The cost of a large near-duplicate cluster is therefore roughly linear, not quadratic.

Candidate pivots are chosen by MinHash, which only affects performance: a set without a pivot forms
a singleton family, and the connected components match those of the full join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    col,
    collect_list,
    count,
    expr,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    nvl,
    pmod,
    size,
    struct,
    xxhash64,
)

from tidetable.llm import token_sets
from tidetable.llm.components import connected_components
from tidetable.llm.documents import (
    DOC_KEY,
    Store,
    join_results,
    doc_key,
    deduplicate_documents,
    working_tables,
)
from tidetable.llm.postings import search_index
from tidetable.llm.ragged import RaggedArray, as_structs
from tidetable.llm.skip_search import DeltaEncodedSets, candidate_pairs
from tidetable.llm.tasks import map_text_column
from tidetable.llm.token_sets import (
    SET_KEY,
    TokenFrequencyOrder,
    is_similar,
    may_be_similar,
)
from tidetable.llm.words import hash_shingles, hash_words, mix64
from tidetable.operators.joins import join_lookup
from tidetable.session import materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75

_FAMILY_HASHES = 2
# Target number of delta tokens per cohort (a batch of followers). Each follower counts as at least 64.
_COHORT_TOKENS, _FOLLOWER_TOKENS = 16_384, 64

_PROFILE_SCHEMA = (
    "set_key_1 bigint, set_key_2 bigint, size int, family_key bigint, commonness double, "
    "prefix array<bigint>, signature array<bigint>"
)


def cluster_similar_documents(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Return ``DOC_KEY``, ``n_shingles``, ``component_id`` and ``is_first`` for each document.

    Text is split on whitespace and ASCII letters are lowercased. A text shorter than
    ``shingle_words`` forms a single shingle, and a text with no words matches nothing. Documents are
    linked when their shingle sets have a Jaccard similarity of at least ``percent``. ``component_id``
    is the minimum ``doc_id`` in the connected component (null if all ids are null), and ``is_first``
    flags that document. Shingles are compared by their 64-bit hashes.
    """
    with working_tables(docs.sparkSession, "jaccard-join") as store:
        return materialize(
            _JaccardJoin(docs, _Shingler.fit(docs, shingle_words, percent), store).run()
        )


def drop_similar_documents(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Drop near-duplicates, keeping one full row for the first document in each component."""
    clusters = cluster_similar_documents(docs, shingle_words, percent)
    first_docs = join_results(
        docs, clusters.where("NOT is_first").select(DOC_KEY), "left_anti"
    )
    return deduplicate_documents(first_docs, clusters.where("is_first"))[0]


@dataclass(frozen=True)
class _Shingler:
    """Converts texts to shingle sets and their join features on the executors."""

    shingle_words: int
    percent: int
    rarity: TokenFrequencyOrder

    @classmethod
    def fit(cls, docs: DataFrame, shingle_words: int, percent: int) -> _Shingler:
        token_order = TokenFrequencyOrder(
            docs, lambda texts: hash_shingles(hash_words(texts), shingle_words)
        )
        return cls(shingle_words, percent, token_order)

    def sets(self, texts: RaggedArray) -> RaggedArray:
        return self.rarity.sorted_sets(
            hash_shingles(hash_words(texts), self.shingle_words)
        )

    def whole_sets(self, texts: RaggedArray) -> pa.Array:
        return self.sets(texts).to_arrow()

    def profiles(self, texts: RaggedArray) -> pa.Array:
        sets = self.sets(texts)
        prefixes = token_sets.extract_prefixes(sets, self.percent)
        # A near-duplicate's edits are its rarest shingles and boilerplate its most frequent, so MinHash
        # the middle half to identify its family. The set with the fewest rare shingles is the pivot.
        middle_tokens = sets.cut(sets.starts + sets.sizes // 4, (sets.sizes + 1) // 2)
        hashes = (
            middle_tokens.holding(mix64(middle_tokens.values, seed))
            for seed in range(_FAMILY_HASHES)
        )
        level_sums = prefixes.holding(self.rarity.levels(prefixes.values)).reduce(
            np.add
        )
        return as_structs(
            **token_sets.compute_set_keys(sets),
            size=sets.sizes.astype(np.int32),
            family_key=sum(hashed.reduce(np.minimum) for hashed in hashes),
            commonness=level_sums / np.maximum(prefixes.sizes, 1),
            prefix=prefixes,
            signature=token_sets.compute_signatures(sets),
        )


class _JaccardJoin:
    """A single run of the join. ``node`` is a row id; each distinct set uses its first row's id."""

    def __init__(self, docs: DataFrame, shingler: _Shingler, store: Store):
        self._docs = docs.select("doc_id", "text")
        self._shingler = shingler
        self._store = store
        self._percent = shingler.percent
        profiles = docs.select(
            *doc_key(),
            map_text_column(docs, shingler.profiles, _PROFILE_SCHEMA).alias("p"),
        )
        node = monotonically_increasing_id().alias("node")
        self._rows = store(profiles.select(node, *DOC_KEY, "p.*"))

    def run(self) -> DataFrame:
        first_doc = _min_by_doc_id("node", "family_key", "commonness").alias("first")
        sets = self._rows.where("size > 0").groupBy(SET_KEY).agg(first_doc)
        sets = self._store(sets.select(*SET_KEY, "first.*"))

        candidate_members = self._fetch(self._propose_pivots(sets))
        followers = self._store(self._followers(candidate_members))
        families = self._store(_compute_family_bounds(followers))
        pairs = self._candidates(
            self._entries(sets, candidate_members, followers, families), families
        )
        roots = connected_components(self._links(pairs, followers, families))

        assignments = sets.join(followers.select("node", "pivot"), "node", "left")
        assignments = assignments.withColumn("node", nvl("pivot", "node")).join(
            roots, "node", "left"
        )
        return self._label(assignments.withColumn("root", nvl("root", "node")))

    def _propose_pivots(self, sets: DataFrame) -> DataFrame:
        pivot = max_by("node", "commonness").alias("pivot")
        pivots = (
            sets.groupBy("family_key").agg(pivot, count("*").alias("n")).where("n > 1")
        )
        return sets.join(self._store(pivots), "family_key").select(
            *DOC_KEY, "node", "pivot"
        )

    def _fetch(self, nodes: DataFrame) -> DataFrame:
        """Add the full sorted set as ``shingles`` to rows that have ``DOC_KEY`` and ``node``."""
        texts = join_results(self._docs, self._store(nodes), "inner").dropDuplicates(
            ["node"]
        )
        shingles = map_text_column(texts, self._shingler.whole_sets, "array<bigint>")
        return self._store(
            texts.withColumn("shingles", shingles).drop("doc_id", "text")
        )

    def _followers(self, candidate_members: DataFrame) -> DataFrame:
        """Return the sets that are similar to their candidate pivot, delta-encoded against it."""
        pivots = candidate_members.where("node = pivot").selectExpr(
            "pivot", "shingles AS led"
        )
        deltas = (
            candidate_members.where("node != pivot")
            .join(pivots, "pivot")
            .selectExpr(
                "node",
                "pivot",
                "size(shingles) AS size",
                "size(led) AS pivot_size",
                "array_except(shingles, led) AS added",
                "array_except(led, shingles) AS lacking",
                "int(array_position(shingles, get(array_intersect(shingles, led), 0))) AS first_shared",
                f"array_except({self._prefix('size(shingles)', 'size(shingles)')}, led) AS own_prefix",
            )
        )
        overlap = expr("size - size(added)")
        size_sum = expr("size + pivot_size")
        return deltas.where(is_similar(overlap, size_sum, self._percent))

    def _entries(
        self,
        sets: DataFrame,
        candidate_members: DataFrame,
        followers: DataFrame,
        families: DataFrame,
    ) -> DataFrame:
        """Build index entries so that a family passes every filter any of its members would pass."""
        family_nodes = followers.selectExpr(
            "explode(array(node, pivot)) AS node"
        ).distinct()
        duplicates = self._rows.select("node").join(sets, "node", "left_anti")
        singletons = join_lookup(
            self._rows,
            self._store(family_nodes.union(duplicates)),
            ["node"],
            "left_anti",
        )
        pivots = candidate_members.join(families, "node")
        added_tokens = (
            followers.selectExpr(
                "pivot", "size", "posexplode(own_prefix) AS (position, token)"
            )
            .groupBy("pivot", "token")
            .agg(F.min("size").alias("size"), expr("max(size - position) AS rest"))
        )
        family_entries = pivots.selectExpr(
            "node",
            "least_size",
            "rest",
            f"{self._prefix('least_size', 'rest')} AS prefix",
        ).union(added_tokens.selectExpr("pivot", "size", "rest", "array(token)"))
        singleton_entries = singletons.selectExpr(
            "node AS set_id", "size", "size AS rest", "prefix"
        )
        return singleton_entries.union(self._store(family_entries)).withColumn(
            "is_open", lit(True)
        )

    def _prefix(self, size_expr: str, remaining_expr: str) -> str:
        return f"slice(shingles, 1, int({remaining_expr} - ({self._percent}L * {size_expr} + 99) DIV 100 + 1))"

    def _candidates(self, entries: DataFrame, families: DataFrame) -> DataFrame:
        """Return the family pairs (``a``, ``b``) that pass the index and signature filters."""
        index_matches = search_index(
            entries, self._percent, candidate_pairs, "a bigint, b bigint"
        )
        pairs = self._store(index_matches.distinct())
        summaries = self._rows.join(families, "node", "left").selectExpr(
            "node",
            "signature",
            "nvl(most_size, size) AS most_size",
            "nvl(spread, 0) AS spread",
        )
        pairs = _join_both_sides(
            pairs, self._store(_filter_paired_nodes(summaries, pairs))
        )
        distance = token_sets.signature_distance(col("a_signature"), col("b_signature"))
        return self._store(
            pairs.where(self._may_link(distance)).drop("a_signature", "b_signature")
        )

    def _may_link(self, pivot_distance: Column) -> Column:
        min_distance = pivot_distance - col("a_spread") - col("b_spread")
        return may_be_similar(
            min_distance, col("a_most_size") + col("b_most_size"), self._percent
        )

    def _links(
        self, pairs: DataFrame, followers: DataFrame, families: DataFrame
    ) -> DataFrame:
        """Return edges between families, checking followers only when the pivots do not match."""
        pivots = self._fetch(
            _filter_paired_nodes(self._rows.select(*DOC_KEY, "node"), pairs)
        )
        overlap = size(array_intersect("a_shingles", "b_shingles")).alias("overlap")
        size_sum = (size("a_shingles") + size("b_shingles")).alias("both_sizes")
        pivot_overlaps = _join_both_sides(pairs, pivots).select(
            *pairs.columns, overlap, size_sum
        )
        pivot_overlaps = self._store(pivot_overlaps)

        is_match = is_similar(col("overlap"), col("both_sizes"), self._percent)
        edges = pivot_overlaps.where(is_match).select("a", "b")
        unresolved_pairs = pivot_overlaps.where(
            ~is_match & self._may_link(expr("both_sizes - 2 * overlap"))
        )
        if unresolved_pairs.isEmpty():
            return edges
        return edges.union(
            self._derive_links(unresolved_pairs, pivots, followers, families)
        )

    def _derive_links(
        self,
        unresolved_pairs: DataFrame,
        pivots: DataFrame,
        followers: DataFrame,
        families: DataFrame,
    ) -> DataFrame:
        """Compare families whose pivots do not match, one pair of bounded-size cohorts at a time."""
        percent = self._percent
        cohort_counts = families.select("node", "cohorts")
        cohorts = self._store(
            followers.join(cohort_counts.toDF("pivot", "cohorts"), "pivot")
            .groupBy("pivot", pmod(xxhash64("node"), "cohorts").alias("cohort"))
            .agg(collect_list(struct("added", "lacking")).alias("members"))
        )
        cohort_pairs = _join_both_sides(
            unresolved_pairs.select("a", "b", "overlap"), cohort_counts, "left"
        )
        for side in "ab":
            cohort_ids = expr(f"explode(sequence(0L, nvl({side}_cohorts, 1) - 1))")
            join_keys = [side, f"{side}_cohort"]
            cohort_pairs = cohort_pairs.withColumn(join_keys[1], cohort_ids)
            cohort_pairs = cohort_pairs.join(
                cohorts.toDF(*join_keys, f"{side}_members"), join_keys, "left"
            )

        @arrow_udf("boolean")
        def has_link(a: pa.Array, b: pa.Array, overlaps: pa.Array) -> pa.Array:
            comparisons = zip(
                map(_cohort, a), map(_cohort, b), overlaps.to_pylist(), strict=True
            )
            return pa.array(
                [x.links_with(y, overlap, percent) for x, y, overlap in comparisons],
                "bool",
            )

        sides = (struct(f"{side}_shingles", f"{side}_members") for side in "ab")
        cohort_pairs = _join_both_sides(cohort_pairs, pivots).hint("rebalance")
        return cohort_pairs.where(
            has_link.asNondeterministic()(*sides, "overlap")
        ).select("a", "b")

    def _label(self, sets: DataFrame) -> DataFrame:
        """Label each row with the id of the first document in its component."""
        sets = self._store(sets.select(*SET_KEY, *DOC_KEY, "root"))
        first_docs = self._store(
            sets.groupBy("root").agg(_min_by_doc_id().alias("first"))
        )
        labels = sets.join(first_docs, "root").select(*SET_KEY, "first")
        return self._rows.join(labels, SET_KEY, "left").selectExpr(
            *DOC_KEY,
            "bigint(size) AS n_shingles",
            "nvl(first.doc_id, doc_id) AS component_id",
            "first IS NULL OR first.doc_id <=> doc_id AND first.text_hash = text_hash AS is_first",
        )


def _min_by_doc_id(*extra_cols: str) -> Column:
    """Return an aggregate that selects the document with the smallest id, nulls last."""
    return F.min(struct(isnull("doc_id").alias("lacks_id"), *DOC_KEY, *extra_cols))


def _compute_family_bounds(followers: DataFrame) -> DataFrame:
    """Compute bounds on member size and distance from the pivot, for each pivot with followers."""
    delta_size = "size(added) + size(lacking)"
    return followers.groupBy(col("pivot").alias("node")).agg(
        expr("min(least(size, pivot_size)) AS least_size"),
        expr("max(greatest(size, pivot_size)) AS most_size"),
        # Tokens added before the first shared token cannot lengthen the suffix of any shared token.
        expr("max(pivot_size + size(added) - (first_shared - 1)) AS rest"),
        expr(f"max({delta_size}) AS spread"),
        expr(
            f"sum({delta_size} + {_FOLLOWER_TOKENS}) DIV {_COHORT_TOKENS} + 1 AS cohorts"
        ),
    )


def _filter_paired_nodes(nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    return nodes.join(
        pairs.selectExpr("explode(array(a, b)) AS node").distinct(), "node"
    )


def _join_both_sides(
    pairs: DataFrame, nodes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``nodes`` on both ``a`` and ``b``, prefixing non-key columns with ``a_`` or ``b_``."""
    for side in "ab":
        column_names = (
            side if name == "node" else f"{side}_{name}" for name in nodes.columns
        )
        pairs = pairs.join(nodes.toDF(*column_names), side, how)
    return pairs


def _cohort(row: pa.StructScalar) -> DeltaEncodedSets:
    pivot, members = row[0], row[1]
    deltas = (
        members.values if members.is_valid else pa.array([], members.type.value_type)
    )
    return DeltaEncodedSets.of(
        pivot.values.to_numpy(), *map(RaggedArray.of_lists, deltas.flatten())
    )
