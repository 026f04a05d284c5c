SELECT id, fetch_id, owner_team, due_at, updated_at AS seen_at
FROM ({{timed_documents}})
WHERE is_open AND updated_at > due_at
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at, fetch_id) = 1
