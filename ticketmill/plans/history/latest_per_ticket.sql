SELECT id, n.fetch_id, updated_at, n.status, n.ownerTeam AS owner_team,
    count(DISTINCT d.fetch_id) AS fetches, bool_or(d.fetch_id > n.fetch_id) AS overtaken
FROM ({{newest_documents}}) n
JOIN ticket_docs d USING (id)
GROUP BY ALL
