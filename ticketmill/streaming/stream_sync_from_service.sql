WITH polls AS (
    SELECT poll_day, coalesce(lag(poll_day) OVER (ORDER BY poll_day), poll_day) - 7 AS first_day
    FROM unnest(['2024-07-01', '2024-07-02', '2024-07-11', '2024-07-12']::DATE[]) AS days(poll_day)
), held AS (
    SELECT * FROM polls JOIN service_versions ON published_at <= poll_day + INTERVAL 11 HOURS
    QUALIFY row_number() OVER (PARTITION BY poll_day, ticket_id ORDER BY version_id DESC) = 1
), listed AS (
    SELECT * FROM held
    WHERE ticket_id <> 0 AND (changed_at - INTERVAL 3 HOURS)::DATE BETWEEN first_day AND poll_day
), chosen AS (
    {{listed_documents}}
), converted AS (
    SELECT fetch_id AS version_id, struct_pack(*COLUMNS(* EXCLUDE (fetch_id))) AS ticket
    FROM ({{ticket_rows}})
), states AS (
    SELECT poll_day, ticket_id, version_id, ticket
    FROM listed LEFT JOIN converted USING (version_id)
    UNION ALL
    SELECT NULL, id, NULL, struct_pack(*COLUMNS(*)) FROM stored_tickets
), steps AS (
    SELECT *,
        lag(ticket IGNORE NULLS) OVER (PARTITION BY ticket_id ORDER BY poll_day NULLS FIRST) AS old
    FROM states
)
SELECT poll_day, ticket_id, version_id,
    CASE WHEN ticket IS NULL THEN 'failed' WHEN old IS NULL THEN 'inserted'
        WHEN to_json(ticket) = to_json(old) THEN 'unchanged' ELSE 'updated' END AS action,
    coalesce(ticket, old).status AS status, coalesce(ticket, old).last_update AS last_update
FROM steps
WHERE poll_day IS NOT NULL
