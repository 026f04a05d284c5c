WITH taken AS (
    SELECT * FROM listing_scans WHERE slice_start < slice_end
), covered AS (
    SELECT slice_start AS since, least(slice_end, min(requested_at)) AS until
    FROM taken
    JOIN listing_pages USING (scan_id)
    WHERE scan_id IN (SELECT scan_id FROM ({{listing_scan_audit}}) WHERE complete)
    GROUP BY scan_id, slice_start, slice_end
    HAVING until > since
), moments AS (
    SELECT unnest([slice_start, slice_end]) AS moment FROM taken UNION SELECT until FROM covered
), counted AS (
    SELECT moment, (SELECT count(*) FROM covered WHERE since <= moment AND moment < until) AS scans
    FROM moments
    WHERE moment < (SELECT max(moment) FROM moments)
)
SELECT moment AS period_start,
    coalesce(lead(moment) OVER (ORDER BY moment), (SELECT max(moment) FROM moments)) AS period_end,
    scans AS complete_scans
FROM (SELECT * FROM counted QUALIFY scans IS DISTINCT FROM lag(scans) OVER (ORDER BY moment))
