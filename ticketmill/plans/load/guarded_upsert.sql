SELECT * EXCLUDE (batch_date)
FROM (FROM stored_tickets UNION ALL BY NAME FROM staged_tickets)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY last_update DESC NULLS LAST, load_id DESC NULLS LAST) = 1
