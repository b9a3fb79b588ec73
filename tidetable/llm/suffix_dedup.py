"""Exact substring deduplication: remove all long repeated passages using a suffix array.

The index finds suffixes that share a head (a fixed-length prefix). Only the bytes around those
suffixes are extracted, grouped by head and compared, so the corpus itself is never sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    expr,
    length,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    substring,
    xxhash64,
    zip_with,
)

from tidetable.llm.documents import (
    DOC_KEY,
    Store,
    join_results,
    doc_key,
    deduplicate_documents,
    working_folder,
    working_tables,
)
from tidetable.llm.expressions import let
from tidetable.llm.ragged import RaggedArray, as_structs
from tidetable.llm.suffix_index import MIN_BYTES, SuffixIndex, doc_hash
from tidetable.llm.suffixes import HEAD_BYTES, compare_windows
from tidetable.llm.tasks import choose_group_count, map_batches, iter_text_batches
from tidetable.operators.joins import broadcast_if_small, join_lookup
from tidetable.session import materialize

BATCHES = 4
CONTEXTS_PER_SALT_SETTING = "spark.tidetable.laneContexts"
CONTEXTS_PER_SALT = 50_000

_CONTEXTS_SCHEMA = (
    "doc_id bigint, text_hash bigint, offset int, before int, context binary"
)
# ``open_shifts`` lists the windows that still need comparing across salts of the same head.
_COMPARISON_SCHEMA = f"{_CONTEXTS_SCHEMA}, start int, end int, open_shifts array<int>"


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, batches: int = BATCHES
) -> DataFrame:
    """Add ``removed_spans`` (duplicate byte ranges) and ``kept`` (the bytes outside them).

    A byte is removed if it lies in a substring of ``min_bytes`` that also occurs elsewhere, in the
    same row or another. All occurrences are removed, including the first. Spans are maximal
    ``[start, end)`` ranges of UTF-8 bytes and may split a character, so ``kept`` is binary.
    Documents are added to a temporary index in ``batches`` parts, which does not affect the result.
    """
    distinct_docs, duplicate_keys = deduplicate_documents(
        docs.select("doc_id", "text"), docs.select(doc_key())
    )
    with working_folder(docs.sparkSession, "suffix-index") as index_dir:
        index = SuffixIndex(docs.sparkSession, index_dir, min_bytes)
        for batch_id in range(batches):
            index.add(distinct_docs.where(pmod(doc_hash(), lit(batches)) == batch_id))
        matches = materialize(index.matches())
    spans = find_duplicate_spans(distinct_docs, matches, min_bytes)
    if duplicate_keys.count():
        full_span = array(
            struct(lit(0).alias("start"), octet_length("text").alias("end"))
        )
        long_docs = distinct_docs.where(octet_length("text") >= min_bytes)
        duplicate_doc_spans = join_results(
            long_docs, duplicate_keys, "left_semi"
        ).select(*doc_key(), full_span)
        spans = materialize(
            join_lookup(
                spans, duplicate_keys, DOC_KEY, "left_anti", null_safe=True
            ).union(duplicate_doc_spans)
        )
    return remove_spans(docs, spans)


def find_duplicate_spans(
    docs: DataFrame, matches: DataFrame, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Extend index ``matches``; return ``DOC_KEY`` and ``removed_spans`` for affected documents."""
    with working_tables(docs.sparkSession, "repeats") as store:
        comparisons = store(_compare_contexts(docs, matches, min_bytes, store))
        spans = comparisons.where("start < end").select(*DOC_KEY, "start", "end")
        pending_contexts = comparisons.where("size(open_shifts) > 0")
        if pending_contexts.count():
            spans = spans.union(_compare_across_salts(pending_contexts, min_bytes))
        return materialize(_merge_spans(spans))


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add ``removed_spans`` (empty if none) and the remaining ``kept`` bytes to each document."""

    def concat_kept_bytes(data: Column) -> Column:
        starts = array_prepend(col("removed_spans.end"), 0)
        ends = array_append(col("removed_spans.start"), length(data))
        segments = zip_with(
            starts, ends, lambda start, end: substring(data, start + 1, end - start)
        )
        return array_join(segments.cast("array<string>"), "").cast("binary")

    docs_with_spans = join_results(docs, spans).withColumn(
        "removed_spans", coalesce("removed_spans", array())
    )
    return docs_with_spans.withColumn(
        "kept", let(expr("binary(nvl(text, ''))"), concat_kept_bytes)
    )


def _compare_contexts(
    docs: DataFrame, matches: DataFrame, width: int, store: Store
) -> DataFrame:
    """Compare the bytes around matching suffixes, salting frequent heads to limit skew."""
    spark = docs.sparkSession
    contexts_per_salt = int(
        spark.conf.get(CONTEXTS_PER_SALT_SETTING, str(CONTEXTS_PER_SALT))
    )
    n_groups = choose_group_count(
        spark, math.ceil(2 * matches.count() / contexts_per_salt)
    )
    salt_counts = matches.groupBy("head_hash").agg(
        ceil(count("*") / contexts_per_salt).alias("lanes")
    )
    # The offsets are a sizable fraction of the corpus, so use a sort-merge join, never a broadcast.
    offsets = matches.groupBy("doc_hash").agg(collect_set("offset").alias("offsets"))
    matched_docs = docs.select(*doc_key(), doc_hash(), "text").join(
        offsets.hint("merge"), "doc_hash"
    )

    def compare_group(contexts: pa.Table) -> pa.Table:
        (batch,) = contexts.combine_chunks().to_batches()
        return pa.Table.from_struct_array(_compute_context_spans(batch, width))

    salt = pmod(xxhash64(*DOC_KEY, "offset"), "lanes")
    return (
        map_batches(matched_docs, partial(_extract_contexts, width), _CONTEXTS_SCHEMA)
        .withColumn(
            "head_hash", expr(f"xxhash64(substring(context, before + 1, {HEAD_BYTES}))")
        )
        .join(
            broadcast_if_small(store(salt_counts.where("lanes > 1"))),
            "head_hash",
            "left",
        )
        .withColumn("group", pmod(xxhash64("head_hash", salt), lit(n_groups)))
        .drop("head_hash")
        .groupBy("group")
        .applyInArrow(compare_group, _COMPARISON_SCHEMA)
    )


def _extract_contexts(width: int, batch: pa.RecordBatch) -> Iterator[pa.StructArray]:
    """Yield the context of each offset: the bytes covered by all windows containing its head."""
    for row_slice, texts in iter_text_batches(batch["text"]):
        offsets = RaggedArray.of_lists(batch["offsets"][row_slice])
        offsets = offsets.where(offsets.values < texts.sizes[offsets.owners()])
        row_indices = offsets.owners()
        bytes_before = np.minimum(offsets.values, width - HEAD_BYTES)
        bytes_after = np.minimum(texts.sizes[row_indices] - offsets.values, width)
        contexts = texts.cut(
            texts.bounds[row_indices] + offsets.values - bytes_before,
            bytes_before + bytes_after,
        )
        keys = {
            name: batch[name].take(row_slice.start + row_indices) for name in DOC_KEY
        }
        yield as_structs(
            **keys,
            offset=offsets.values,
            before=bytes_before,
            context=contexts.to_binary(),
        )


def _compute_context_spans(batch: pa.RecordBatch, width: int) -> pa.StructArray:
    """Compute the span of each context's duplicate windows, which all overlap at the head."""
    contexts = RaggedArray.of_texts(batch["context"])
    offsets = batch["offset"].to_numpy()
    is_duplicate, is_leader = compare_windows(
        contexts, batch["before"].to_numpy(), width
    )
    has_duplicate = is_duplicate.any(axis=0)
    is_salted = batch["lanes"].is_valid().to_numpy(False)
    starts = offsets - (len(is_duplicate) - 1 - is_duplicate[::-1].argmax(axis=0))
    ends = np.where(
        has_duplicate, offsets - is_duplicate.argmax(axis=0) + width, starts
    )
    is_pending = is_leader & is_salted
    shifts = np.nonzero(is_pending[:, is_salted].T)[1].astype(np.int32)
    return as_structs(
        **{name: batch[name] for name in (*DOC_KEY, "offset", "before")},
        context=contexts.cut(contexts.starts, contexts.sizes * is_salted).to_binary(),
        start=starts.astype(np.int32),
        end=ends.astype(np.int32),
        open_shifts=RaggedArray.of_sizes(shifts, is_pending.sum(axis=0)),
    ).filter(has_duplicate | is_salted)


def _compare_across_salts(pending_contexts: DataFrame, width: int) -> DataFrame:
    """Find duplicate windows across salts by digest; each salt emits a given window only once."""
    windows = pending_contexts.selectExpr(
        "*", "explode(open_shifts) AS shift"
    ).selectExpr(
        *DOC_KEY,
        "offset - shift AS start",
        f"unhex(sha1(substring(context, before - shift + 1, {width}))) AS digest",
        "shift",
    )
    n_copies = count("*").over(Window.partitionBy("digest", "shift"))
    duplicates = windows.withColumn("copies", n_copies).where("copies > 1")
    return duplicates.select(*DOC_KEY, "start", col("start") + width)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted array per document."""
    window_spec = Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("start") > prev_max_end)
        .withColumn("run", count_if("opens").over(window_spec))
        .groupBy(*DOC_KEY, "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(DOC_KEY)
        .agg(sort_array(collect_list("span")).alias("removed_spans"))
    )
