WITH listings AS (
    SELECT DISTINCT run_day, ticket_id, true AS listed
    FROM ({{paged_key_scan}})
    JOIN listing_scans USING (scan_id)
), chosen AS (
    SELECT *, request_id AS fetch_id
    FROM ({{typed_responses}})
    JOIN listing_scans USING (scan_id)
    WHERE id = ticket_id
    QUALIFY row_number() OVER (PARTITION BY run_day, id ORDER BY request_id DESC) = 1
), every_run AS (
    -- Every run that has a ticket's document ends a spell of waiting for it.
    SELECT run_day, ticket_id, listed IS NOT NULL AS listed, request_id,
        count(request_id) OVER (PARTITION BY ticket_id ORDER BY run_day DESC) AS spell
    FROM (SELECT DISTINCT ticket_id, unnest((SELECT list(run_day) FROM listing_scans)) AS run_day
        FROM listings)
    LEFT JOIN listings USING (run_day, ticket_id)
    LEFT JOIN chosen USING (run_day, ticket_id)
), due AS (
    SELECT *, row_number() OVER (PARTITION BY ticket_id, spell ORDER BY run_day) AS turn,
        last_value(request_id IGNORE NULLS) OVER (PARTITION BY ticket_id ORDER BY run_day) AS held
    FROM (
        SELECT * FROM every_run
        QUALIFY bool_or(listed) OVER (PARTITION BY ticket_id, spell ORDER BY run_day)
    )
)
SELECT run_day, ticket_id, listed, turn > 1 AS carried, request_id,
    if(request_id IS NULL, turn, 0)::INT AS missed_runs,
    if(held IS NULL, s.status, t.status) AS status,
    if(held IS NULL, s.last_update, t.last_update) AS last_update
FROM due
LEFT JOIN ({{ticket_rows}}) t ON t.fetch_id = held
LEFT JOIN stored_tickets s ON s.id = ticket_id
