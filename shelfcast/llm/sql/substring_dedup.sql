WITH numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
),
windows AS (
    SELECT *, CASE WHEN count(*) OVER w = 20 THEN string_agg(word, ' ') OVER w END AS twenty_words
    FROM numbered WINDOW w AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
judged AS (
    SELECT *, bool_or(seen_before) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM (
        SELECT doc_id, place, word,
               twenty_words IS NOT NULL
               AND row_number() OVER (PARTITION BY twenty_words ORDER BY doc_id, place) > 1 AS seen_before
        FROM windows
    )
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN judged USING (doc_id) GROUP BY doc_id
