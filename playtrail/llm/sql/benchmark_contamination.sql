WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), worded AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM worded WHERE kind = 'item' AND len(words) > 0
), placed AS (
    SELECT kind, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), windows AS (
    SELECT kind, id, place, size, array_to_string(following[:size], ' ') AS phrase
    FROM (
        SELECT *, list(word) OVER (PARTITION BY kind, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS following
        FROM placed
    ) JOIN sizes ON len(following) >= size AND (kind = 'document' OR size = least(n_words, 10))
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item_id, unnest(range(d.place, d.place + d.size)) AS place
    FROM windows d JOIN windows i USING (phrase)
    WHERE d.kind = 'document' AND i.kind = 'item'
)
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE kind = 'document'
GROUP BY id, len(words)
