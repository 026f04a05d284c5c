WITH uses AS (
    SELECT field_id, list_transform([field_id], {{read_custom_field}})[1] AS result,
        len([e FOR e IN customFieldValues IF e.customFieldId = field_id]) AS entries
    FROM (
        SELECT customFieldValues,
            unnest(list_distinct([e.customFieldId FOR e IN customFieldValues])) AS field_id
        FROM ({{newest_documents}})
    )
), dictionary AS (
    SELECT field_id, arg_max(field_label, entry_no) AS field_label FROM custom_fields GROUP BY ALL
)
SELECT field_id, field_label, count(entries) AS tickets, count(nullif(result, '')) AS filled,
    count(*) FILTER (entries > 1) AS repeated, count(DISTINCT nullif(result, '')) AS distinct_values
FROM uses
FULL JOIN dictionary USING (field_id)
GROUP BY ALL
