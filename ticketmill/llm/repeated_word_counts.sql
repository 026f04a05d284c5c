WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
), windows AS (
    SELECT *, count(*) OVER ahead AS size, md5(string_agg(word, ' ') OVER ahead) AS content
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT *, size = 50 AND min(doc_id) OVER (PARTITION BY content) < doc_id AS opens_repeat
    FROM windows
), marked AS (
    SELECT *, bool_or(opens_repeat) OVER behind AS removed
    FROM judged
    WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents
LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
