WITH chosen AS (
    SELECT * FROM ({{newest_documents}})
    WHERE updated_at::DATE BETWEEN '2024-06-23' AND '2024-06-30'
)
{{stored_after_loading}}
