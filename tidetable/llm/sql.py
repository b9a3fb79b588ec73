"""Brute-force DuckDB reference SQL for some of the reports in ``queries``."""

_LOWERCASE_TEXT = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_WHITESPACE_WORDS = (
    rf"coalesce(regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+'), [])"
)
_ALPHANUMERIC_WORDS = rf"coalesce(regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), [])"

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 4], ' ')
        FOR i IN generate_series(1, greatest(len(words) - 4, least(len(words), 1)))
    ]) AS shingles
    FROM (SELECT doc_id, {_WHITESPACE_WORDS} AS words FROM documents)
), postings AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY 1) USING (doc_id)
"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS MATERIALIZED (
    SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents
), items AS MATERIALIZED (
    SELECT item_id, words, least(len(words), 10) AS width
    FROM (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark) WHERE len(words) > 0
), item_windows AS (
    SELECT item_id, unnest([
        array_to_string(words[i:i + width - 1], ' ')
        FOR i IN generate_series(1, len(words) - width + 1)
    ]) AS phrase
    FROM items
), doc_windows AS (
    SELECT doc_id, width, unnest(generate_series(1, len(words) - width + 1)) AS start, unnest([
        array_to_string(words[i:i + width - 1], ' ')
        FOR i IN generate_series(1, len(words) - width + 1)
    ]) AS phrase
    FROM docs, (SELECT DISTINCT width FROM items)
), hits AS (
    SELECT doc_id, count(DISTINCT position) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS ids
    FROM (
        SELECT doc_id, item_id, unnest(range(start, start + width)) AS position
        FROM doc_windows JOIN item_windows USING (phrase)
    ) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(ids, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""
