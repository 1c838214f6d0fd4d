WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM (SELECT doc_id, len(words) AS size, unnest(words) AS word, unnest(range(size)) AS place FROM texts)
    QUALIFY len(shingle) = least(size, 5)
), members AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS other FROM texts
    UNION SELECT doc_id, b FROM reachable JOIN links ON a = other
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reachable LEFT JOIN (SELECT DISTINCT doc_id, size FROM members) USING (doc_id)
GROUP BY doc_id, size
