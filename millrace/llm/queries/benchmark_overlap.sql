WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id, least(13, len(words)) AS size, unnest(list_transform(
        range(1, greatest(len(words) - 11, 2)), lambda i: array_to_string(words[i:i + 12], ' '))) AS phrase
    FROM split WHERE is_item AND len(words) > 0
), phrases AS (
    SELECT id, size, unnest(range(1, len(words) - size + 2)) AS first_word, unnest(list_transform(
        range(1, len(words) - size + 2), lambda i: array_to_string(words[i:i + size - 1], ' '))) AS phrase
    FROM split, (SELECT DISTINCT size FROM windows) WHERE NOT is_item
), hits AS (
    SELECT p.id, w.id::VARCHAR AS item, unnest(range(first_word, first_word + size)) AS word
    FROM phrases p JOIN windows w USING (size, phrase)
), totals AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN totals USING (id) WHERE NOT is_item
