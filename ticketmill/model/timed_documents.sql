-- The documents that name a ticket, with their times in local time.
SELECT * EXCLUDE (times), times[1] AS updated_at, times[2] AS created_at, times[3] AS due_at,
    times[4] AS resolved_at,
    isDeleted IS NOT TRUE AND coalesce(times[4], times[5], times[6]) IS NULL AS is_open,
    coalesce(ownerTeam, '') AS owner_team
FROM (
    SELECT *, list_transform(
        [lastUpdate, createdDate, slaSolutionDate, resolvedIn, canceledIn, closedIn],
        {{read_local_time}}) AS times
    FROM ticket_docs
    WHERE id <> 0
)
