WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)
), runs AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id, item_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) run
    FROM (SELECT doc_id, item_id, len(words) AS size, unnest(words) AS word, unnest(range(size)) AS place FROM texts)
), windows AS (
    SELECT item_id, run FROM runs WHERE item_id IS NOT NULL AND len(run) = least(size, 10)
), hits AS (
    SELECT doc_id, w.item_id::VARCHAR AS item, unnest(range(place, place + len(w.run))) AS place
    FROM (SELECT doc_id, place, run[:length] AS run FROM runs, (SELECT DISTINCT len(run) AS length FROM windows))
    JOIN windows w USING (run)
), totals AS (
    SELECT doc_id, count(DISTINCT place) AS hit, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)
WHERE doc_id IS NOT NULL
