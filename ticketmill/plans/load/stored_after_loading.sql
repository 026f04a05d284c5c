-- The ticket table once the documents in "chosen" have replaced the stored rows.
SELECT * EXCLUDE (fetch_id) FROM ({{ticket_rows}})
UNION ALL
SELECT * FROM stored_tickets WHERE id NOT IN (SELECT id FROM chosen)
