WITH outages AS (
    SELECT id, client_id, span[1] AS starts, coalesce(span[2], DATE '2024-06-30') AS ends
    FROM (
        SELECT id, clients[1].id AS client_id, list_transform(
            list_transform([140568, 140569], {{read_custom_field}}),
            {{read_local_time}})::DATE[] AS span
        FROM ({{newest_documents}})
        WHERE isDeleted IS NOT TRUE AND client_id <> ''
    )
), outage_days AS (
    SELECT id, client_id, starts + unnest(generate_series(0, ends - starts))::INT AS down_day
    FROM outages
), islands AS (
    SELECT *, down_day - dense_rank() OVER (PARTITION BY client_id ORDER BY down_day)::INT AS island
    FROM outage_days
)
SELECT client_id, min(down_day) AS first_day, max(down_day) AS last_day,
    count(DISTINCT down_day)::INT AS down_days, count(DISTINCT id) AS tickets
FROM islands
GROUP BY client_id, island
