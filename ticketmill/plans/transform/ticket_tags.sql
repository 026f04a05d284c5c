SELECT id, slot::INT AS slot, tag, slot <= 5 AS stored
FROM (
    SELECT id, unnest(pieces) AS tag, generate_subscripts(pieces, 1) AS slot
    FROM (
        SELECT id,
            string_split(regexp_replace(array_to_string(tags, ','), '[][ '']', '', 'g'), ',') pieces
        FROM ({{newest_documents}})
    )
)
WHERE tag <> ''
