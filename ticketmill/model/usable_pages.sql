-- The listing responses that are JSON arrays, with their number of entries and their ticket ids.
SELECT *, json_array_length(page)::BIGINT AS entries, [
    try_cast(listed AS BIGINT) FOR listed IN json_extract(page, '$[*].id')
    IF json_type(listed) IN ('BIGINT', 'UBIGINT') AND try_cast(listed AS BIGINT) <> 0
] AS ids
FROM (SELECT *, try_cast(body AS JSON) AS page FROM listing_pages WHERE http_status = 200)
WHERE json_type(page) = 'ARRAY'
