-- Each link as one of the tickets in "tickets" names it.
SELECT *
FROM (
    SELECT unnest(parentTickets).id AS parent_id, id AS child_id, true AS by_child FROM tickets
    UNION
    SELECT id, unnest(childrenTickets).id, false FROM tickets
)
WHERE parent_id <> 0 AND child_id <> 0
