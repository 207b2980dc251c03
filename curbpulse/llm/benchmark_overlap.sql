WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, len(words) AS n_words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
          UNION ALL SELECT item_id, true, text FROM benchmark)
),
sizes AS (SELECT DISTINCT least(n_words, 10) AS size FROM texts WHERE is_item AND n_words > 0),
starts AS (
    SELECT *, list(word) OVER (
        PARTITION BY row_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT row_no, id, is_item, n_words,
                 unnest(words) AS word, unnest(range(n_words)) AS start
          FROM texts)
),
windows AS MATERIALIZED (
    SELECT row_no, id, is_item, size, start, array_to_string(ahead[:size], ' ') AS content
    FROM starts JOIN sizes ON size <= len(ahead)
    WHERE NOT is_item OR size = least(n_words, 10)
),
hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (SELECT own.row_no, item.id::VARCHAR AS item_id,
                 unnest(range(own.start, own.start + own.size)) AS place
          FROM windows AS own JOIN windows AS item USING (content)
          WHERE item.is_item AND NOT own.is_item)
    GROUP BY row_no
)
SELECT id AS doc_id, n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
WHERE NOT is_item
