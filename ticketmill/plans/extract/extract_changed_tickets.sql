SELECT ticket_id,
    CASE WHEN count(document) > 0 THEN 'fetched'
        WHEN count(r.request_id) > 0 THEN 'failed' ELSE 'unanswered' END AS outcome,
    count(r.request_id) AS attempts,
    max(r.request_id) FILTER (document IS NOT NULL) AS request_id,
    arg_max(document, r.request_id) FILTER (document IS NOT NULL) AS payload
FROM ({{paged_key_scan}})
LEFT JOIN ({{distinct_responses}}) r USING (scan_id, ticket_id)
GROUP BY ticket_id
