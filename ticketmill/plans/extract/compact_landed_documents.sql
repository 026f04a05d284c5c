SELECT updated_at::DATE AS update_day, count(DISTINCT (id, updated_at)) AS versions,
    count(DISTINCT id) AS tickets, max(fetch_id) AS last_fetch_id,
    count(*) - versions AS copies_dropped
FROM ({{timed_documents}})
WHERE updated_at IS NOT NULL
GROUP BY update_day
