"""Brute-force DuckDB reference SQL for some of the queries, used by tests to verify results."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
starts AS (
    SELECT doc_id, words, unnest(generate_series(1, greatest(len(words) - 3, 1))) AS start
    FROM worded WHERE len(words) > 0
),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start:start + 3], ' ') AS shingle FROM starts
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 80 * (x.n_shingles + y.n_shingles - n)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

EMBEDDING_GROUPS = """
WITH RECURSIVE
usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y ON x.vec_id <> y.vec_id
    WHERE CASE WHEN len(x.vector) = len(y.vector)
        THEN list_cosine_similarity(x.vector, y.vector) >= 0.95 END
),
reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT vec_id, b FROM reached JOIN links ON a = other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
    min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""

BOILERPLATE_FREE_TEXTS = """
WITH
split AS (
    SELECT doc_id, source, sha256(text) AS text_key, length(text) AS text_chars,
        string_split(text, chr(10)) AS parts
    FROM documents
),
placed AS (
    SELECT doc_id, source, text_key, text_chars,
        unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM split
),
lines AS (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS core FROM placed),
shared AS (
    SELECT core FROM lines WHERE core <> '' GROUP BY core
    HAVING count(DISTINCT source) >= 10 AND count(DISTINCT text_key) >= 10
),
printed AS (
    SELECT text_key, text_chars, core, count(DISTINCT line_no) AS times
    FROM lines JOIN shared USING (core) GROUP BY ALL
),
texts AS (
    SELECT text_key,
        sum(length(core)) >= 400 AND 2 * sum(length(core) * times) > text_chars AS is_copy
    FROM printed GROUP BY text_key, text_chars
),
verdicts AS (
    SELECT text_key, core, NOT is_copy OR avg(is_copy::INT) OVER (PARTITION BY core) < 0.5 AS frame
    FROM printed JOIN texts USING (text_key)
),
judged AS (
    SELECT doc_id, line, line_no, coalesce(frame, false) AS goes
    FROM lines LEFT JOIN verdicts USING (text_key, core)
)
SELECT
    doc_id,
    CASE WHEN count(line) > 0
        THEN coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), '') END AS text,
    count(line) AS n_lines,
    count(*) FILTER (goes) AS n_removed
FROM split LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
