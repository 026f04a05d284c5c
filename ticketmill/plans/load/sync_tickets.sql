WITH chosen AS (
    SELECT *, request_id AS fetch_id
    FROM ({{typed_responses}})
    SEMI JOIN ({{paged_key_scan}}) USING (scan_id, ticket_id)
    WHERE id <> 0
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY request_id DESC) = 1
)
{{stored_after_loading}}
