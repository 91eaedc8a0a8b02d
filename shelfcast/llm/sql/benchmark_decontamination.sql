WITH texts AS (
    SELECT doc_id, item_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
), items AS (
    SELECT *, least(len(words), 10) AS width FROM texts WHERE doc_id IS NULL AND len(words) > 0
), runs AS (
    SELECT doc_id, item_id, width, unnest(range(1, len(words) - width + 2)) AS place,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM (FROM items UNION ALL FROM texts, (SELECT DISTINCT width FROM items) WHERE doc_id IS NOT NULL)
), hits AS (
    SELECT docs.doc_id, windows.item_id, unnest(range(docs.place, docs.place + docs.width)) AS place
    FROM runs docs JOIN runs windows USING (run)
    WHERE docs.doc_id IS NOT NULL AND windows.doc_id IS NULL
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT hits.item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY ALL
