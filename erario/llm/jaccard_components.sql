-- Documents link when their five-word shingles overlap in 80% of their union; a component is named by its least id.
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[place:place + 4], ' ') FOR place IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
shared AS (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS overlap
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id != b.doc_id GROUP BY ALL
),
links AS (
    SELECT src, dst FROM shared JOIN sizes a ON src = a.doc_id JOIN sizes b ON dst = b.doc_id
    WHERE 100 * overlap >= 80 * (a.n_shingles + b.n_shingles - overlap)
),
reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, dst FROM reached JOIN links ON other_id = src
)
SELECT doc_id, n_shingles, min(other_id) AS component_id, count(*) AS component_size
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
