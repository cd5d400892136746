"""DuckDB SQL equivalents of the exact deduplication queries in ``queries``. Document ids are assumed to be unique."""

REPEATED_PASSAGES = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM texts),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS passage
    FROM words),
judged AS (SELECT *, place + 12 <= n AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM texts),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
    FROM words),
shingles AS (SELECT DISTINCT doc_id, shingle FROM windows WHERE place = 1 OR place + 3 <= n),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS size
    FROM shingles AS one JOIN shingles AS other USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes AS one ON one.doc_id = a JOIN sizes AS other ON other.doc_id = b
    WHERE 100 * shared.size >= 80 * (one.size + other.size - shared.size)),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, b FROM reachable JOIN links ON a = reached)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reachable JOIN sizes USING (doc_id)
GROUP BY doc_id, size
"""
