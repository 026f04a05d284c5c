-- The pages that each scan gets to, one after another, including an empty last one.
WITH RECURSIVE pages AS (
    SELECT * FROM ({{usable_pages}})
    QUALIFY row_number() OVER (PARTITION BY scan_id, page_skip ORDER BY page_id) = 1
), reached AS (
    SELECT * FROM pages WHERE page_skip = 0
    UNION ALL
    SELECT pages.*
    FROM reached
    JOIN pages ON pages.scan_id = reached.scan_id AND pages.page_skip = reached.page_skip + 20
    WHERE reached.entries > 0
)
SELECT * FROM reached
