SELECT request_id, ticket_id,
    CASE WHEN id <> 0 THEN 'landed' WHEN http_status = 200 THEN 'quarantine' ELSE 'failed'
        END AS route,
    CASE WHEN route = 'quarantine' THEN if(document IS NULL, 'corrupt', 'no_id') END AS reason,
    nullif(id, 0) AS id, CASE WHEN route = 'landed' THEN status END AS status,
    CASE WHEN route = 'landed' THEN list_transform([lastUpdate], {{read_local_time}})[1]
        END AS updated_at
FROM ({{typed_responses}})
