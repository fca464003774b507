WITH texts AS (
    SELECT doc_id, item_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)),
windows AS (
    SELECT item_id, least(len(words), 10) AS width,
           unnest([words[n + 1:n + 10] FOR n IN range(greatest(len(words) - 9, 1))]) AS run
    FROM texts WHERE doc_id IS NULL AND len(words) > 0),
runs AS (
    SELECT doc_id, unnest(range(len(words))) AS start,
           unnest([words[n + 1:n + width] FOR n IN range(len(words))]) AS run
    FROM texts, (SELECT DISTINCT width FROM windows) WHERE doc_id IS NOT NULL),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit,
           list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
          FROM runs JOIN windows USING (run))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
