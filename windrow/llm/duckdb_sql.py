"""Brute-force reference implementations of two corpus queries, in DuckDB SQL."""

# Reference query for benchmark_overlap.
BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
),
split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE is_item AND words <> []),
places AS (
    SELECT is_item, id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
           len(words) AS total
    FROM split
),
ahead AS (
    SELECT *, list(word) OVER (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS words
    FROM places
),
windows AS (
    SELECT is_item, id, place, width, words[:width] AS words
    FROM ahead JOIN widths ON len(words) >= width AND (NOT is_item OR width = least(total, 10))
),
hits AS (
    SELECT own.id, item.id::VARCHAR AS item, unnest(range(own.place, own.place + own.width)) AS hit
    FROM windows own JOIN windows item USING (words)
    WHERE item.is_item AND NOT own.is_item
)
SELECT id AS doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM split WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
"""

# Reference query for near_duplicate_groups.
NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
shingles AS (
    SELECT DISTINCT doc_id, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM places QUALIFY place = 1 OR len(shingle) = 5
),
sized AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS other_id, one.size
    FROM sized one JOIN sized other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
),
reached AS (
    FROM links
    UNION
    SELECT reached.doc_id, links.other_id, reached.size
    FROM reached JOIN links ON reached.other_id = links.doc_id
)
SELECT doc_id, coalesce(min(size), 0) AS n_shingles,
       coalesce(min(other_id), doc_id) AS component_id, component_id = doc_id AS kept
FROM documents LEFT JOIN reached USING (doc_id)
GROUP BY doc_id
"""
