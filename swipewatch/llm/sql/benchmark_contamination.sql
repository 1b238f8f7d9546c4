-- For every document, the words that lie in a window of ten words from a benchmark item, and the items found.
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), split AS (
    SELECT
        is_item, id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM texts
), item_windows AS (
    SELECT
        CAST(id AS VARCHAR) AS item, least(len(words), 10) AS size,
        unnest([array_to_string(words[p + 1:p + 10], ' ') FOR p IN range(greatest(len(words) - 9, 1))]) AS phrase
    FROM split WHERE is_item AND len(words) > 0
), document_windows AS (
    SELECT
        id, size, unnest(range(len(words) - size + 1)) AS start,
        unnest([array_to_string(words[p + 1:p + size], ' ') FOR p IN range(len(words) - size + 1)]) AS phrase
    FROM split JOIN (SELECT DISTINCT size FROM item_windows) ON size <= len(words) WHERE NOT is_item
), hits AS (
    SELECT id, item, unnest(range(start, start + size)) AS position
    FROM document_windows JOIN item_windows USING (size, phrase)
)
SELECT
    id AS doc_id,
    any_value(len(words)) AS n_words,
    count(DISTINCT position) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id
