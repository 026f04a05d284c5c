-- The stored tickets that are not deleted, with empty text for missing labels.
SELECT * REPLACE (
    coalesce(owner_team, '') AS owner_team, coalesce(category, '') AS category,
    coalesce(urgency, '') AS urgency, coalesce(service_first_level, '') AS service_first_level,
    coalesce(warranty, '') AS warranty, coalesce(sla_delay_reason, '') AS sla_delay_reason
)
FROM stored_tickets
WHERE is_deleted IS NOT TRUE
