SELECT date_trunc('month', sla_solution_date)::DATE AS due_month, owner_team,
    count(*) FILTER (resolved_in <= sla_solution_date) AS met,
    count(*) FILTER (coalesce(resolved_in, '2024-02-01') > sla_solution_date) AS breached,
    count(*) - met - breached AS pending, met / nullif(met + breached, 0) AS compliance
FROM ({{undeleted_tickets}})
WHERE sla_solution_date IS NOT NULL AND canceled_in IS NULL
GROUP BY due_month, owner_team
