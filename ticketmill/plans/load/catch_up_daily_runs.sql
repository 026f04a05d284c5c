WITH newest_by_run AS (
    SELECT *
    FROM ({{timed_documents}})
    JOIN (SELECT DATE '2024-06-24' + range::INT AS run_day FROM range(7))
        ON (fetched_at - INTERVAL 3 HOURS)::DATE <= run_day
    QUALIFY row_number() OVER (
        PARTITION BY run_day, id ORDER BY updated_at DESC NULLS LAST, fetch_id DESC) = 1
), chosen AS (
    SELECT * FROM newest_by_run
    WHERE updated_at::DATE BETWEEN run_day - 7 AND run_day
    QUALIFY run_day = max(run_day) OVER (PARTITION BY id)
)
{{stored_after_loading}}
