WITH gaps AS (
    SELECT id, updated_at,
        updated_at - lag(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS gap
    FROM ({{distinct_versions}})
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 24 HOURS)
        OVER (PARTITION BY id ORDER BY updated_at) AS session_no
    FROM gaps
)
SELECT id, min(updated_at) AS session_start, max(updated_at) AS session_end, count(*) AS changes
FROM numbered
GROUP BY id, session_no
