WITH cells AS (
    SELECT id, field_id::BIGINT AS field_id,
        list_transform([field_id], {{read_custom_field}})[1] AS raw_value
    FROM ({{newest_documents}}),
        unnest([153473, 93889, 153475, 93891, 153478, 153594, 178948]) fields(field_id)
), trimmed AS (
    SELECT *, list_transform([replace(raw_value, 'R$', '')], {{trim_white_space}})[1] AS bare
    FROM cells
    WHERE raw_value <> ''
)
SELECT id, field_id, raw_value, try_cast(replace(CASE
    WHEN regexp_full_match(bare, '[+-]?\d{1,3}(\.\d{3})+(,\d{1,2})?') THEN replace(bare, '.', '')
    WHEN regexp_full_match(bare, '[+-]?\d+([.,]\d{1,2})?') THEN bare
END, ',', '.') AS DECIMAL(18, 2)) AS amount
FROM trimmed
