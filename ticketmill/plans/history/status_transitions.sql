WITH states AS (SELECT id, updated_at, coalesce(status, '') AS state FROM ({{distinct_versions}}))
SELECT state AS from_status, next_state AS to_status, count(*) AS transitions,
    count(DISTINCT id) AS tickets, avg(hours) AS mean_hours, max(hours) AS max_hours
FROM ({{finished_stays}})
GROUP BY ALL
