SELECT time_bucket(INTERVAL 5 MINUTES, requested_at) - to_minutes(earlier) AS window_start,
    count(*) AS requests, count(*) FILTER (http_status IS DISTINCT FROM 200) AS failures,
    count(*) FILTER (http_status = 429) AS throttled, failures / requests AS failure_rate
FROM ({{distinct_responses}}), unnest([0, 5]) shifts(earlier)
GROUP BY window_start
