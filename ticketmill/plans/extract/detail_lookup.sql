SELECT ticket_id, id IS NOT NULL AS landed, fetch_id, subject, status,
    lastUpdate AS last_update_text
FROM (SELECT DISTINCT ticket_id FROM ({{paged_key_scan}}))
LEFT JOIN ({{newest_documents}}) ON id = ticket_id
