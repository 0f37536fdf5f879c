WITH RECURSIVE sets AS (
    SELECT
        doc_id,
        list_distinct([
            array_to_string(words[place:place + 2], ' ')
            FOR place IN range(1, greatest(len(words) - 2, least(len(words), 1)) + 1)
        ]) AS shingles
    FROM ${document_words}
),
entries AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM entries a JOIN entries b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON other = a
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sets JOIN reachable USING (doc_id)
GROUP BY doc_id
