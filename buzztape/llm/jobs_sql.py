"""Brute-force DuckDB reference queries for the corpus jobs that have exact results."""

NEAREST_VECTORS = """
WITH usable AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id,
           list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.row_no, q.vec_id AS query_id, c.vec_id,
           list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM usable q JOIN usable c ON q.row_no <> c.row_no
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY row_no ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 20
"""

EXACT_COPIES = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER ranked = 1 AS kept, sha256(content) AS text_sha256
FROM texts
WINDOW ranked AS (PARTITION BY content ORDER BY code_points DESC, doc_id NULLS LAST)
"""

NEAR_COPIES = r"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY doc_id NULLS LAST) AS row_no, doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w,
                                      lead(word, 3) OVER w, lead(word, 4) OVER w) AS shingle
    FROM places
    WINDOW w AS (PARTITION BY row_no ORDER BY place)
    QUALIFY place <= greatest(n - 4, 1)
), sizes AS (
    SELECT row_no, count(*) AS n FROM shingles GROUP BY row_no
), links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.row_no AS one, b.row_no AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.row_no = one JOIN sizes b ON b.row_no = other
    WHERE 100 * shared >= 80 * (a.n + b.n - shared)
), reached(row_no, member) AS (
    SELECT row_no, row_no FROM texts
    UNION SELECT row_no, other FROM reached JOIN links ON one = member
), components AS (
    SELECT row_no, min(member) AS keeper, count(*) AS group_size FROM reached GROUP BY row_no
)
SELECT t.doc_id, coalesce(s.n, 0) AS n_shingles, k.doc_id AS component_id, group_size,
       keeper = t.row_no AS kept
FROM texts t
JOIN components c ON c.row_no = t.row_no
JOIN texts k ON k.row_no = keeper
LEFT JOIN sizes s ON s.row_no = t.row_no
"""

SOURCE_DIVERGENCE = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang,
           coalesce(source, '') AS source,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS MATERIALIZED (
    SELECT row_no, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), kept AS (
    SELECT lang, term, count(*) AS in_lang FROM uses
    GROUP BY lang, term HAVING count(DISTINCT row_no) >= 30
), sources AS MATERIALIZED (
    SELECT DISTINCT lang, source FROM texts
), shares AS MATERIALIZED (
    SELECT lang, source, term, coalesce(found, 0) AS here,
           1 + 1000000000::HUGEINT * (here + 5) // sum(here + 5) OVER whole AS p,
           1 + 1000000000::HUGEINT * (in_lang + 5) // sum(in_lang + 5) OVER whole AS q
    FROM sources JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS found FROM uses GROUP BY ALL)
        USING (lang, source, term)
    WINDOW whole AS (PARTITION BY lang, source)
), gaps AS (
    SELECT lang, a.source, b.source AS item, abs(a.p - b.p) AS gap
    FROM shares a JOIN shares b USING (lang, term)
    UNION ALL SELECT lang, a.source, b.source, 0 FROM sources a JOIN sources b USING (lang)
), items AS (
    SELECT lang, source, 'pair' AS part, item, sum(gap) AS value
    FROM gaps WHERE source <> item GROUP BY ALL
    UNION ALL SELECT lang, source, 'term', term, p - q FROM shares WHERE here > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 50
"""
