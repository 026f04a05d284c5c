WITH typed AS (
    SELECT sheet_row_id,
        json_transform(try_cast(owner_json AS JSON),
            '{"businessName": "TEXT", "profileType": "INT"}') AS agent,
        json_transform(try_cast(created_by_json AS JSON),
            '{"businessName": "TEXT", "personType": "INT"}') AS author,
        json_transform(try_cast(tags_json AS JSON), '["TEXT"]') AS labels,
        json_transform(try_cast(clients_json AS JSON), '[{"id": "TEXT"}]') AS clients,
        json_transform(try_cast(parents_json AS JSON), '[{"id": "BIGINT"}]') AS parents
    FROM ticket_sheets
)
SELECT sheet_row_id, agent.businessName AS owner_business_name,
    agent.profileType AS owner_profile_type, author.businessName AS created_by_business_name,
    author.personType AS created_by_person_type, len(labels)::INT AS tag_count,
    len(clients)::INT AS client_count, len(parents)::INT AS parent_count,
    CASE WHEN labels IS NOT NULL THEN coalesce(array_to_string(labels, '|'), '') END AS tags,
    CASE WHEN clients IS NOT NULL
        THEN coalesce(array_to_string([c.id FOR c IN clients], '|'), '') END AS client_ids,
    CASE WHEN parents IS NOT NULL
        THEN coalesce(array_to_string([p.id FOR p IN parents], '|'), '') END AS parent_ids
FROM typed
