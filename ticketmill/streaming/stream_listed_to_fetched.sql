SELECT page_id, p.ticket_id, p.scan_id, min(r.request_id) AS request_id,
    date_diff('microsecond', p.requested_at, arg_min(r.requested_at, r.request_id)) / 1e6
        AS delay_seconds
FROM (SELECT page_id, scan_id, requested_at, unnest(ids) AS ticket_id FROM ({{usable_pages}})) p
LEFT JOIN ({{distinct_responses}}) r
    ON r.scan_id = p.scan_id AND r.ticket_id = p.ticket_id AND r.document IS NOT NULL
    AND r.requested_at BETWEEN p.requested_at AND p.requested_at + INTERVAL 10 MINUTES
GROUP BY page_id, p.ticket_id, p.scan_id, p.requested_at
