"""Brute-force reference implementations that compute the operators' expected results."""

import itertools
import re
from collections import Counter


def extract_words(text, pattern=rb"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").encode().lower())


def is_similar(left, right, threshold_pct):
    return bool(left) and 100 * len(left & right) >= threshold_pct * len(left | right)


def removed_lines(rows, threshold_pct=75):
    """Map each id to the indices of its lines similar to an earlier line. Ids must be unique."""
    seen_word_sets, removed = [], {}
    for doc_id, text in sorted(rows):
        removed[doc_id] = []
        for line_no, line in enumerate((text or "").split("\n")):
            words = set(extract_words(line))
            if any(is_similar(words, other, threshold_pct) for other in seen_word_sets):
                removed[doc_id].append(line_no)
            seen_word_sets.append(words)
    return removed


def extract_shingles(text, size=5):
    words = extract_words(text)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def components(rows, size=5, threshold_pct=75):
    """Return each row's id, shingle count and the minimum id in its connected component."""
    shingle_sets = [extract_shingles(text, size) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    for left, right in itertools.combinations(range(len(rows)), 2):
        if clusters[left] is not clusters[right] and is_similar(
            shingle_sets[left], shingle_sets[right], threshold_pct
        ):
            merged = clusters[left] | clusters[right]
            for member in merged:
                clusters[member] = merged
    member_ids = [
        {rows[member][0] for member in cluster} - {None} for cluster in clusters
    ]
    return [
        (row[0], len(shingles), min(ids, default=None))
        for row, shingles, ids in zip(rows, shingle_sets, member_ids)
    ]


def repeats(rows, width):
    """Return each row's id, maximal repeated spans and the bytes outside those spans."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(x[i : i + width] for x in texts for i in range(len(x) - width + 1))
    results = []
    for (doc_id, _), text in zip(rows, texts, strict=True):
        mask = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if counts[text[i : i + width]] > 1:
                mask[i : i + width] = b"\1" * width
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", mask)
        ]
        results.append(
            (
                doc_id,
                spans,
                bytes(byte for byte, masked in zip(text, mask) if not masked),
            )
        )
    return results


def contamination(rows, items, width=10):
    """Return each row's id, word count, matched word positions and matched benchmark item ids."""
    pattern = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    ngram_index = {}
    for item_id, text in items:
        words = extract_words(text, pattern)
        for i in range(max(len(words) - width + 1, bool(words))):
            ngram_index.setdefault(tuple(words[i : i + width]), set()).add(item_id)
    results = []
    for doc_id, text in rows:
        words = extract_words(text, pattern)
        positions = set()
        item_ids = set()
        for size in {len(ngram) for ngram in ngram_index}:
            for i in range(len(words) - size + 1):
                if matched_ids := ngram_index.get(tuple(words[i : i + size])):
                    positions.update(range(i, i + size))
                    item_ids |= matched_ids
        results.append(
            (doc_id, len(words), sorted(positions), sorted(item_ids - {None}))
        )
    return results
