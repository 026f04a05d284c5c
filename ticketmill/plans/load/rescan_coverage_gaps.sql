WITH held AS (
    SELECT * FROM service_versions WHERE ticket_id <> 0
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY version_id DESC) = 1
), listed AS (
    SELECT held.*, period_start AS gap_start
    FROM held
    JOIN ({{listing_coverage_gaps}}) ON changed_at BETWEEN period_start AND period_end
    WHERE complete_scans = 0
), chosen AS (
    {{listed_documents}}
), loaded AS (
    SELECT id, version_id, gap_start FROM chosen JOIN listed ON fetch_id = version_id
)
SELECT * FROM ({{stored_after_loading}}) LEFT JOIN loaded USING (id)
