WITH undeleted AS ({{undeleted_tickets}}), tagged AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS uses
    FROM (SELECT DISTINCT id, unnest([tag1, tag2, tag3, tag4, tag5]) AS tag FROM undeleted)
    WHERE tag <> ''
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS tickets, a.uses AS tickets_a,
    b.uses AS tickets_b, count(*) * (SELECT count(*) FROM undeleted) / (a.uses * b.uses) AS lift
FROM tagged a
JOIN tagged b ON a.id = b.id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.uses, b.uses
