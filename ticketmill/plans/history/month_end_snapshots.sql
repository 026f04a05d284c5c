SELECT snapshot_day, id, fetch_id, updated_at, coalesce(status, '') AS status, owner_team,
    isDeleted AS is_deleted
FROM unnest(['2024-03-31', '2024-04-30', '2024-05-31', '2024-06-30']::DATE[]) days(snapshot_day)
JOIN ({{distinct_versions}}) ON updated_at::DATE <= snapshot_day
QUALIFY updated_at = max(updated_at) OVER (PARTITION BY snapshot_day, id)
