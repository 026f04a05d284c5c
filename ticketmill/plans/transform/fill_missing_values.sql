SELECT sheet_row_id, coalesce(id, 0) AS id, coalesce(subject, '') AS subject,
    coalesce(status, '') AS status, coalesce(justification, '') AS justification,
    coalesce(owner_team, '') AS owner_team, is_deleted,
    coalesce(if(isnan(life_time_working_time), NULL, life_time_working_time), 0)
        AS life_time_working_time,
    coalesce(if(isnan(stopped_time), NULL, stopped_time), 0) AS stopped_time,
    if(isnan(service_cost), NULL, service_cost) AS service_cost,
    if(isnan(real_client_charge), NULL, real_client_charge) AS real_client_charge
FROM ticket_sheets
