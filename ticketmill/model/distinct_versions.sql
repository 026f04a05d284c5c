-- The document fetched last for each ticket and instant of change.
SELECT *
FROM ({{timed_documents}})
WHERE updated_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY fetch_id DESC) = 1
