SELECT owner_team, sla_delay_reason, count(*) AS tickets,
    count(*) / sum(count(*)) OVER (PARTITION BY owner_team) AS share,
    median(date_diff('microsecond', sla_solution_date, resolved_in) / 3.6e9) AS median_delay_hours,
    rank() OVER (PARTITION BY owner_team ORDER BY count(*) DESC)::INT AS reason_rank
FROM ({{undeleted_tickets}})
WHERE resolved_in > sla_solution_date
GROUP BY owner_team, sla_delay_reason
