-- Each ticket's newest document.
SELECT *
FROM ({{timed_documents}})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, fetch_id DESC) = 1
