WITH chosen AS ({{newest_documents}})
SELECT * EXCLUDE (fetch_id)
FROM (FROM stored_tickets UNION ALL BY NAME FROM ({{ticket_rows}}))
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY last_update DESC NULLS LAST, fetch_id NULLS LAST) = 1
