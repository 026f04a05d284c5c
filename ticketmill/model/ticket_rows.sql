-- fetch_id and the 51 table columns for the documents in "chosen".
WITH field_ids AS (
    SELECT list(DISTINCT field_id) AS ids FROM custom_fields
), unpacked AS (
    SELECT chosen.*, map(ids, list_transform(ids, {{read_custom_field}})) AS field,
        string_split(regexp_replace(
            coalesce(array_to_string(tags, ','), ''), '[][ '']', '', 'g'), ',') AS tag
    FROM chosen, field_ids
    WHERE id <> 0
), parsed AS (
    SELECT *,
        [date_trunc('second', moment) FOR moment IN list_transform(
            [createdDate, lastUpdate, resolvedIn, canceledIn, closedIn, slaSolutionDate,
                lastActionDate],
            {{read_local_time}})] AS times,
        list_transform(
            [field[140568], field[153480], field[153593], field[140569], field[106738]],
            {{read_local_time}})::DATE[] AS dates,
        list_transform(list_transform(
            [replace(field[93889], 'R$', ''), field[153475], replace(field[93891], 'R$', ''),
                replace(field[153478], 'R$', ''), replace(field[153594], 'R$', ''), field[178948]],
            {{trim_white_space}}), {{read_number}}) AS amounts
    FROM unpacked
)
SELECT fetch_id, id, coalesce(subject, '') AS subject,
    coalesce(serviceFirstLevel, '') AS service_first_level, coalesce(category, '') AS category,
    coalesce(urgency, '') AS urgency, coalesce(status, '') AS status,
    coalesce(justification, '') AS justification, isDeleted AS is_deleted,
    times[1] AS created_date, times[2] AS last_update, times[3] AS resolved_in,
    times[4] AS canceled_in, times[5] AS closed_in,
    coalesce(ownerTeam, '') AS owner_team, owner.businessName AS owner_business_name,
    coalesce(lifeTimeWorkingTime, 0) AS life_time_working_time,
    coalesce(stoppedTime, 0) AS stopped_time,
    coalesce(stoppedTimeWorkingTime, 0) AS stopped_time_working_time,
    coalesce(slaSolutionTime, 0) AS sla_solution_time,
    coalesce(slaResponseTime, 0) AS sla_response_time,
    times[6] AS sla_solution_date, times[7] AS last_action_date,
    CASE WHEN len(parentTickets) = 0 THEN 'Pai' ELSE 'Filho' END AS relative_tickets,
    tag[1] AS tag1, tag[2] AS tag2, tag[3] AS tag3, tag[4] AS tag4, tag[5] AS tag5,
    field[93892] AS authorized_by, nullif(field[153473], '') AS estimated_service_cost,
    amounts[1] AS service_cost, dates[1] AS plant_downtime_start_date,
    dates[2] AS payment_entry_date, dates[3] AS final_payment_date,
    dates[4] AS plant_downtime_solution_date, dates[5] AS next_contact_date,
    field[95239] AS responsible_team, field[93890] AS warranty,
    field[146754] AS plant_downtime_justification, field[146010] AS sla_delay_reason,
    field[146011] AS sla_delay_complement, field[146013] AS zero_out_of_margin_budget_reason,
    field[146014] AS zero_out_of_margin_budget_complement, field[74474] AS file_number,
    field[158945] AS call_folder, amounts[2] AS estimated_client_charge,
    amounts[3] AS real_client_charge, amounts[4] AS entry_value,
    amounts[5] AS final_payment_value, amounts[6] AS sv_cost, field[92564] AS service_detail
FROM parsed
