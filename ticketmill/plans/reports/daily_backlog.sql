WITH lifetimes AS (
    SELECT owner_team, created_date::DATE AS opens,
        greatest(least(resolved_in, canceled_in, closed_in, 'infinity')::DATE, opens) AS ends
    FROM ({{undeleted_tickets}})
    WHERE created_date IS NOT NULL
), days AS (
    SELECT range::DATE AS report_day
    FROM range(DATE '2023-01-01', DATE '2024-02-01', INTERVAL 1 DAY)
)
SELECT report_day, owner_team, count(*) FILTER (opens = report_day) AS opened,
    count(*) FILTER (ends = report_day) AS ended,
    count(*) FILTER (opens <= report_day AND ends > report_day) AS open_at_end
FROM days, lifetimes
GROUP BY ALL
