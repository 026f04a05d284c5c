WITH chosen AS (
    SELECT * FROM ({{newest_documents}})
    WHERE updated_at::DATE BETWEEN '2024-03-01' AND '2024-05-31'
)
SELECT * EXCLUDE (fetch_id) FROM ({{ticket_rows}})
