-- Any fetch of a change may stand for it. If all arrive in one micro-batch, it is the first.
SELECT id, updated_at, min(fetch_id) AS fetch_id
FROM ({{timed_documents}})
WHERE updated_at IS NOT NULL
GROUP BY ALL
