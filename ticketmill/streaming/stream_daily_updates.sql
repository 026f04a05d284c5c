SELECT updated_at::DATE AS update_day, owner_team, count(DISTINCT (id, updated_at)) AS changes,
    max(updated_at) AS last_change
FROM ({{timed_documents}})
WHERE updated_at IS NOT NULL
GROUP BY ALL
