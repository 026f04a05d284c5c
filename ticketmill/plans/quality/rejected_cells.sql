WITH landed AS (
    SELECT DISTINCT * FROM ticket_docs WHERE id <> 0
), fields(field_id, column_name, reason, symbol) AS (
    VALUES (140568, 'plant_downtime_start_date', 'bad_date', ''),
        (153480, 'payment_entry_date', 'bad_date', ''),
        (153593, 'final_payment_date', 'bad_date', ''),
        (140569, 'plant_downtime_solution_date', 'bad_date', ''),
        (106738, 'next_contact_date', 'bad_date', ''),
        (93889, 'service_cost', 'bad_amount', 'R$'),
        (153475, 'estimated_client_charge', 'bad_amount', ''),
        (93891, 'real_client_charge', 'bad_amount', 'R$'),
        (153478, 'entry_value', 'bad_amount', 'R$'),
        (153594, 'final_payment_value', 'bad_amount', 'R$'),
        (178948, 'sv_cost', 'bad_amount', '')
), cells AS (
    SELECT fetch_id, column_name, id,
        list_transform([field_id], {{read_custom_field}})[1] AS raw_value, reason, symbol
    FROM landed, fields
    UNION ALL
    SELECT fetch_id,
        unnest(['created_date', 'last_update', 'resolved_in', 'canceled_in', 'closed_in',
            'sla_solution_date', 'last_action_date']),
        id,
        unnest([createdDate, lastUpdate, resolvedIn, canceledIn, closedIn, slaSolutionDate,
            lastActionDate]),
        'bad_time', ''
    FROM landed
), trimmed AS (
    SELECT *, list_transform([replace(raw_value, symbol, '')], {{trim_white_space}})[1] AS bare
    FROM cells
    WHERE raw_value <> ''
)
SELECT fetch_id, column_name, id, raw_value, reason
FROM trimmed
WHERE CASE WHEN reason = 'bad_amount'
    THEN bare <> '' AND list_transform([bare], {{read_number}})[1] IS NULL
    ELSE list_transform([raw_value], {{read_local_time}})[1] IS NULL END
UNION ALL
SELECT fetch_id, 'tags', id, array_to_string(tags, ','), 'extra_tags'
FROM landed
WHERE len(string_split(array_to_string(tags, ','), ',')) > 5
