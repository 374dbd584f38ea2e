WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT DISTINCT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
), split AS (
    SELECT doc_id, item_id, row_number() OVER () AS text_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM split
    WHERE item_id IS NOT NULL AND len(words) > 0
), windows AS (
    SELECT doc_id, item_id, text_no, width, unnest(range(1, len(words) - width + 2)) AS place,
        unnest([array_to_string(words[n:n + width - 1], ' ')
                FOR n IN range(1, len(words) - width + 2)]) AS phrase
    FROM split JOIN widths ON item_id IS NULL OR width = least(len(words), 13)
), occurrences AS (
    SELECT doc.doc_id, item.item_id, item.text_no, doc.width, doc.place,
        doc.place - item.place AS diagonal,
        doc.place - row_number() OVER (
            PARTITION BY doc.doc_id, item.text_no, diagonal ORDER BY doc.place) AS run
    FROM windows doc JOIN windows item USING (phrase)
    WHERE doc.item_id IS NULL AND item.item_id IS NOT NULL
), hits AS (
    SELECT doc_id, item_id, count(*) + width - 1 AS length,
        unnest(range(min(place), max(place) + width)) AS word
    FROM occurrences GROUP BY doc_id, item_id, text_no, width, diagonal, run
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated, coalesce(max(length), 0) AS longest_match
FROM (SELECT doc_id, len(words) AS n_words FROM split WHERE item_id IS NULL)
    LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
