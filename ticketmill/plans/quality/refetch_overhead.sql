SELECT (fetched_at - INTERVAL 3 HOURS)::DATE AS fetch_day, count(*) AS fetches,
    count(*) FILTER (sighting = 1) AS new_changes, avg((sighting > 1)::INT) AS repeated_share
FROM (
    SELECT *, row_number() OVER (PARTITION BY id, updated_at ORDER BY fetched_at) AS sighting
    FROM (SELECT DISTINCT id, updated_at, fetch_id, fetched_at FROM ({{timed_documents}}))
    WHERE updated_at IS NOT NULL
)
GROUP BY fetch_day
