WITH RECURSIVE split AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM split
),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS shingle
    FROM words
    WINDOW text AS (PARTITION BY doc_id ORDER BY position)
    QUALIFY position <= greatest(n_words - 2, 1)
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
common AS (
    SELECT one.doc_id AS one_id, other.doc_id AS other_id, count(*) AS shared
    FROM shingles AS one
    JOIN shingles AS other USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT one_id, other_id
    FROM common
    JOIN sizes AS one ON one.doc_id = one_id
    JOIN sizes AS other ON other.doc_id = other_id
    WHERE 100 * shared >= 85 * (one.n_shingles + other.n_shingles - shared)
),
reached(doc_id, reached_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other_id FROM reached JOIN links ON one_id = reached_id
)
SELECT doc_id, n_shingles, min(reached_id) AS component_id, doc_id = min(reached_id) AS kept
FROM sizes
JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
