WITH RECURSIVE tickets AS (
    SELECT id, [p.id FOR p IN parentTickets IF p.id <> 0][1] AS parent_id
    FROM ({{newest_documents}})
), passed AS (
    SELECT id, id AS ancestor FROM tickets
    UNION
    SELECT passed.id, parent_id
    FROM passed
    JOIN tickets ON tickets.id = ancestor AND parent_id IS NOT NULL
)
SELECT passed.id, max(ancestor) FILTER (parent_id IS NULL) AS root_id,
    CASE WHEN root_id IS NOT NULL THEN count(*)::INT - 1 END AS depth,
    bool_or(tickets.id IS NOT NULL) FILTER (parent_id IS NULL) AS root_known,
    root_id IS NULL AS looped
FROM passed
LEFT JOIN tickets ON tickets.id = ancestor
GROUP BY passed.id
