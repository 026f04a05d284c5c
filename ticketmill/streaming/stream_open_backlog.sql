SELECT owner_team, coalesce(urgency, '') AS urgency, count(*) AS open_tickets,
    count(*) - count(nullif(owner.businessName, '')) AS unassigned,
    date_trunc('second', min(created_at)) AS oldest_created
FROM ({{newest_documents}})
WHERE is_open
GROUP BY ALL
