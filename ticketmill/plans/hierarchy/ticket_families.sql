WITH RECURSIVE tickets AS ({{newest_documents}}), links AS (
    SELECT unnest([parent_id, child_id]) AS one, unnest([child_id, parent_id]) AS other
    FROM ({{named_links}})
), offered AS (
    -- A ticket's id spreads along links until it meets a ticket with a smaller one.
    SELECT id, id AS label FROM tickets
    UNION
    SELECT other, label
    FROM offered
    JOIN links ON one = offered.id
    WHERE other > label OR other NOT IN (SELECT id FROM tickets)
)
SELECT id, min(label) AS family_id, count(*) OVER (PARTITION BY min(label)) AS family_size
FROM offered
SEMI JOIN tickets USING (id)
GROUP BY id
