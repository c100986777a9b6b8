WITH texts AS (
    SELECT doc_id, NULL AS item, text FROM documents
    UNION ALL
    SELECT NULL, CAST(item_id AS VARCHAR), text FROM benchmark
), worded AS (
    SELECT doc_id, item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), item_starts AS (
    SELECT item, words, least(len(words), 10) AS width,
        unnest(range(1, len(words) - least(len(words), 10) + 2)) AS start
    FROM worded WHERE item IS NOT NULL AND len(words) > 0
), grams AS (
    SELECT item, width, array_to_string(words[start : start + width - 1], ' ') AS gram
    FROM item_starts
), document_starts AS (
    SELECT doc_id, words, width, unnest(range(1, len(words) - width + 2)) AS start
    FROM worded, (SELECT DISTINCT width FROM grams) WHERE doc_id IS NOT NULL
), hit_words AS (
    SELECT doc_id, item, unnest(range(start, start + grams.width)) AS word
    FROM document_starts AS d
    JOIN grams ON gram = array_to_string(words[start : start + d.width - 1], ' ')
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM hit_words GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
