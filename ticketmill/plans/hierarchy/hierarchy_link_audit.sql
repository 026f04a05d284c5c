WITH tickets AS ({{newest_documents}}), links AS (
    SELECT parent_id, child_id, bool_or(by_child) AS named_by_child,
        bool_or(NOT by_child) AS named_by_parent
    FROM ({{named_links}})
    GROUP BY ALL
)
SELECT *, CASE WHEN parent_id = child_id THEN 'self'
    WHEN parent_id NOT IN (SELECT id FROM tickets) OR child_id NOT IN (SELECT id FROM tickets)
        THEN 'dangling'
    WHEN named_by_child <> named_by_parent THEN 'one_sided'
    ELSE 'mutual' END AS verdict
FROM links
