WITH RECURSIVE chosen AS ({{newest_documents}}), costs AS (
    SELECT id, service_cost FROM ({{ticket_rows}})
), links AS (
    SELECT * FROM (SELECT id, unnest(parentTickets).id AS parent_id FROM chosen)
    WHERE parent_id IN (SELECT id FROM chosen)
), reached AS (
    SELECT id, id AS ancestor FROM chosen
    UNION
    SELECT reached.id, parent_id FROM reached JOIN links ON links.id = ancestor
)
SELECT ancestor AS id, max(service_cost) FILTER (reached.id = ancestor) AS own_cost,
    count(*) - 1 AS descendants, coalesce(sum(service_cost), 0) AS total_cost
FROM reached
JOIN costs ON costs.id = reached.id
GROUP BY ancestor
