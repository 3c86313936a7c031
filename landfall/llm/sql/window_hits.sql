-- Per document: the words inside windows of benchmark items, by a plain join on spelt-out windows.
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0),
windows AS (
    SELECT is_item, id, width, start, array_to_string(words[start : start + width - 1], ' ') AS spelt
    FROM (
        SELECT *, unnest(range(1, len(words) - width + 2)) AS start
        FROM texts JOIN widths ON NOT is_item OR width = least(len(words), 10)
    )
),
hits AS (
    SELECT own.id, item.id::VARCHAR AS item_id, unnest(range(own.start, own.start + own.width)) AS place
    FROM windows AS own JOIN windows AS item USING (spelt)
    WHERE item.is_item AND NOT own.is_item
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id
