WITH tickets AS (
    SELECT id, clients[1].id AS client_id, serviceFirstLevel AS service, created_at, resolved_at
    FROM ({{newest_documents}})
    WHERE isDeleted IS NOT TRUE AND client_id <> '' AND service <> ''
)
SELECT t.id, p.id AS previous_id, client_id, service,
    date_diff('microsecond', p.resolved_at, t.created_at) / 3.6e9 AS gap_hours
FROM tickets t
JOIN tickets p USING (client_id, service)
WHERE p.id <> t.id AND gap_hours > 0 AND gap_hours <= 720
QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY p.resolved_at DESC, p.id DESC) = 1
