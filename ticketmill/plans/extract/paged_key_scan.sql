SELECT scan_id, ticket_id, min(page_skip) AS first_skip, count(*) AS times_listed
FROM (SELECT scan_id, page_skip, unnest(ids) AS ticket_id FROM ({{pages_read}}))
GROUP BY ALL
