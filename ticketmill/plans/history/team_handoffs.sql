WITH states AS (SELECT id, updated_at, owner_team AS state FROM ({{distinct_versions}}))
SELECT state AS from_owner_team, next_state AS to_owner_team, count(*) AS transitions,
    count(DISTINCT id) AS tickets, avg(hours) AS mean_hours, max(hours) AS max_hours
FROM ({{finished_stays}})
GROUP BY ALL
