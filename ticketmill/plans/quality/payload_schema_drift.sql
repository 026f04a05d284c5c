WITH bodies AS (
    SELECT * FROM ({{distinct_responses}}) WHERE document IS NOT NULL
), members AS (
    SELECT request_id, requested_at, unnest(json_keys(document)) AS field_name,
        unnest(json_type(document, '$.*')) AS kind,
        generate_subscripts(json_keys(document), 1) AS place
    FROM bodies
), last_members AS (
    SELECT * FROM members QUALIFY place = max(place) OVER (PARTITION BY request_id, field_name)
)
SELECT field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    bool_or(field_name IN (
        SELECT column_name FROM (DESCRIBE SELECT * EXCLUDE (fetch_id, fetched_at) FROM ticket_docs)
    )) AS declared,
    count(*) AS documents, count(*) / (SELECT count(*) FROM bodies) AS share,
    min(requested_at) AS first_seen, max(requested_at) AS last_seen
FROM last_members
GROUP BY field_name, json_type
