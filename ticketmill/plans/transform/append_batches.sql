SELECT 'stored_tickets' AS source_table, id, NULL::BIGINT AS load_id, NULL::BIGINT AS sheet_row_id,
    NULL::DATE AS batch_date, subject, status, category, owner_team, is_deleted,
    if(isnan(service_cost), NULL, service_cost) AS service_cost
FROM stored_tickets
UNION ALL
SELECT 'staged_tickets', id, load_id, NULL, batch_date, subject, status, category, owner_team,
    is_deleted, if(isnan(service_cost), NULL, service_cost)
FROM staged_tickets
UNION ALL
SELECT 'ticket_sheets', id, NULL, sheet_row_id, NULL, subject, status, NULL, owner_team,
    is_deleted, if(isnan(service_cost), NULL, service_cost)
FROM ticket_sheets
