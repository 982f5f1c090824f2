"""DuckDB reference queries for the expected job outputs, run against a ``documents`` view."""

_LOWER_TEXT_SQL = """translate(
    coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""
_WORD_PATTERN_SQL = r"'[^\x20\x09-\x0D]+'"

EXACT_DUPLICATE_GROUPS = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       row_number() OVER (same ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, text_sha256
FROM (SELECT doc_id, sha256({_LOWER_TEXT_SQL}) AS text_sha256 FROM documents)
WINDOW same AS (PARTITION BY text_sha256)
"""

# Covers only the quality report columns that do not depend on a fitted model.
QUALITY_COUNTS = f"""
WITH parts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, {_WORD_PATTERN_SQL}) AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD_PATTERN_SQL})] AS lines
    FROM documents),
numbered AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts),
phrases AS (
    SELECT row_no, place,
           word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS phrase
    FROM numbered WINDOW text AS (PARTITION BY row_no ORDER BY place)),
repeated AS (
    FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1),
covered AS (
    SELECT row_no, count(DISTINCT place) AS n_covered
    FROM (SELECT row_no, unnest([place, place + 1, place + 2]) AS place FROM repeated)
    GROUP BY row_no)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\\x20\\x09-\\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM parts LEFT JOIN covered USING (row_no)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
texts AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, {_WORD_PATTERN_SQL}) AS words FROM documents),
numbered AS (
    SELECT doc_id, len(words) AS n_words,
           unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM numbered QUALIFY place <= greatest(n_words - 4, 1)),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
members AS (FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT reach.doc_id, other_id FROM reach JOIN links ON links.doc_id = reached)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""
