WITH requests AS (
    SELECT *, document IS NULL AS failed,
        count(document) OVER (PARTITION BY scan_id, ticket_id ORDER BY request_id DESC) AS streak
    FROM ({{distinct_responses}})
)
SELECT min(request_id) AS first_request_id, scan_id, ticket_id,
    count(*) FILTER (failed) AS failures,
    last(http_status ORDER BY request_id) FILTER (failed) AS last_status,
    bool_or(NOT failed) AS recovered,
    date_diff('microsecond', arg_min(requested_at, request_id),
        max(requested_at) FILTER (NOT failed)) / 1e6 AS wait_seconds
FROM requests
GROUP BY scan_id, ticket_id, streak
HAVING failures > 0
