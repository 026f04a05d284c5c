WITH scans AS (
    SELECT scan_id, count(*) AS requests,
        count(*) FILTER (page_id NOT IN (SELECT page_id FROM ({{usable_pages}}))) AS failed_requests
    FROM listing_pages
    GROUP BY scan_id
)
SELECT scan_id, coalesce(bool_or(p.entries = 0), false) AS complete,
    coalesce(max(page_skip + 20) FILTER (p.entries > 0), 0) AS stop_skip,
    coalesce(sum(p.entries), 0)::BIGINT AS entries,
    len(list_distinct(flatten(list(ids)))) AS tickets,
    count(*) FILTER (p.entries BETWEEN 1 AND 19) AS short_pages, requests, failed_requests
FROM scans
LEFT JOIN ({{pages_read}}) p USING (scan_id)
GROUP BY scan_id, requests, failed_requests
