WITH RECURSIVE split AS (
    SELECT doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM placed
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 1 OR count(*) OVER five = 5
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
intersections AS (
    SELECT one.doc_id, other.doc_id AS other_id, count(*) AS shared
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT one.doc_id, other_id
    FROM intersections
    JOIN sizes AS one USING (doc_id)
    JOIN sizes AS other ON other.doc_id = other_id
    WHERE 100 * shared >= 80 * (one.n_shingles + other.n_shingles - shared)
),
link_counts AS (
    SELECT doc_id, count(*) FILTER (other_id <> doc_id) AS n_links
    FROM documents LEFT JOIN links USING (doc_id)
    GROUP BY doc_id
),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (doc_id) WHERE origin < other_id
)
SELECT doc_id, n_shingles, min(origin) AS component_id, n_links
FROM sizes JOIN reached USING (doc_id) JOIN link_counts USING (doc_id)
GROUP BY ALL
