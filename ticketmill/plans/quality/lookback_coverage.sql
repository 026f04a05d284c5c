WITH lags AS (
    SELECT id,
        greatest((min(fetched_at) - INTERVAL 3 HOURS)::DATE - updated_at::DATE, 0)::INT AS lag_days
    FROM ({{timed_documents}})
    WHERE updated_at IS NOT NULL
    GROUP BY id, updated_at
)
SELECT lag_days, count(*) AS changes, count(DISTINCT id) AS tickets, covered_share,
    lag_days > 7 AS beyond_lookback
FROM (SELECT *, cume_dist() OVER (ORDER BY lag_days) AS covered_share FROM lags)
GROUP BY ALL
