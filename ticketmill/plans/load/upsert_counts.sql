WITH states AS (
    SELECT id, load_id, batch_date,
        to_json(struct_pack(*COLUMNS(* EXCLUDE (load_id, batch_date)))) AS content
    FROM (FROM stored_tickets UNION ALL BY NAME FROM staged_tickets)
), steps AS (
    SELECT *, lag(content) OVER (PARTITION BY id ORDER BY load_id NULLS FIRST) AS held FROM states
)
SELECT batch_date, count(*) FILTER (held IS NULL) AS inserted,
    count(*) FILTER (held <> content) AS updated, count(*) FILTER (held = content) AS unchanged,
    inserted + 2 * updated AS affected_rows
FROM steps
WHERE load_id IS NOT NULL
GROUP BY batch_date
