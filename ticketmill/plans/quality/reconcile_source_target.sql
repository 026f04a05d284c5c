SELECT coalesce(d.id, s.id) AS id, date_trunc('second', updated_at) AS source_update,
    last_update AS stored_update,
    CASE WHEN s.id IS NULL THEN 'missing'
        WHEN d.id IS NULL THEN 'not_fetched'
        WHEN source_update > coalesce(stored_update, '-infinity') THEN 'stale'
        WHEN stored_update > coalesce(source_update, '-infinity') THEN 'ahead'
        ELSE 'current' END AS verdict
FROM ({{newest_documents}}) d
FULL JOIN stored_tickets s ON s.id = d.id
