-- The documents of the versions in "listed" whose body has their ticket's id.
WITH detail_responses AS (
    SELECT version_id AS request_id, 0 AS scan_id, ticket_id, 200 AS http_status, body FROM listed
)
SELECT *, request_id AS fetch_id FROM ({{typed_responses}}) WHERE id = ticket_id
