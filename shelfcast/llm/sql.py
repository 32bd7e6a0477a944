"""Straightforward DuckDB SQL reference implementations that define the expected output of the corpus jobs."""

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_LOWERED_TEXT = f"translate(coalesce(text, ''), '{_UPPER}', '{_LOWER}')"

BENCHMARK_CONTAMINATION = rf"""
WITH doc_words AS (
    SELECT doc_id, regexp_extract_all({_LOWERED_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), item_words AS (
    SELECT item_id, regexp_extract_all({_LOWERED_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           least(len(words), 13) AS width
    FROM benchmark
), windows AS (
    SELECT DISTINCT item_id, width,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM item_words WHERE width > 0
), passages AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS first_word,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS width FROM doc_words)
), hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first_word, first_word + width)) AS word_no
    FROM passages JOIN windows USING (width, passage)
), hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS hit, count(DISTINCT item) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS item_list
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(item_list, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM doc_words LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_DOCUMENTS = rf"""
WITH RECURSIVE doc_words AS (
    SELECT doc_id, regexp_extract_all({_LOWERED_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM doc_words WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT one.doc_id AS a, other.doc_id AS b
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY a, b, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON reached = a
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached) AS component_id
FROM reachable LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id, size
"""
