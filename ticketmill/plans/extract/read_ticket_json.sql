SELECT request_id, document IS NULL AS corrupt, id, subject, status, isDeleted AS is_deleted,
    lastUpdate AS last_update_text, stoppedTime AS stopped_time,
    owner.businessName AS owner_business_name, len(tags)::INT AS tag_count,
    len(clients)::INT AS client_count, len(customFieldValues)::INT AS custom_entry_count
FROM ({{typed_responses}})
WHERE http_status = 200
