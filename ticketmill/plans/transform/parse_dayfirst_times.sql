SELECT sheet_row_id, id, times[1] AS created_date, times[2] AS last_update, times[3] AS resolved_in,
    times[4] AS canceled_in, times[5] AS closed_in, times[6] AS sla_solution_date,
    times[7] AS last_action_date, dates[1] AS plant_downtime_start_date,
    dates[2] AS payment_entry_date, dates[3] AS final_payment_date,
    dates[4] AS plant_downtime_solution_date, dates[5] AS next_contact_date
FROM (
    -- A text is exact if writing its value gives the text again.
    SELECT sheet_row_id, id, [
        CASE WHEN strftime(try_strptime(t, '%d/%m/%Y %H:%M:%S'), '%d/%m/%Y %H:%M:%S') = t
            THEN try_strptime(t, '%d/%m/%Y %H:%M:%S') END
        FOR t IN [created_date, last_update, resolved_in, canceled_in, closed_in, sla_solution_date,
            last_action_date]
    ] AS times, [
        CASE WHEN strftime(try_strptime(t, '%d/%m/%Y'), '%d/%m/%Y') = t
            THEN try_strptime(t, '%d/%m/%Y')::DATE END
        FOR t IN [plant_downtime_start_date, payment_entry_date, final_payment_date,
            plant_downtime_solution_date, next_contact_date]
    ] AS dates
    FROM ticket_sheets
)
