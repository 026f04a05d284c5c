SELECT resolved_month, owner_team,
    row_number() OVER (PARTITION BY resolved_month, owner_team
        ORDER BY count(*) DESC, owner_business_name)::INT AS place,
    owner_business_name, count(*) AS resolved,
    sum(coalesce(life_time_working_time, 0))::BIGINT AS working_minutes
FROM (SELECT *, date_trunc('month', resolved_in)::DATE resolved_month FROM ({{undeleted_tickets}}))
WHERE resolved_in IS NOT NULL AND owner_business_name <> ''
GROUP BY resolved_month, owner_team, owner_business_name
QUALIFY place <= 3
