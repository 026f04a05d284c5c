SELECT c.id AS client_id,
    last(c.businessName ORDER BY fetch_id, place) FILTER (c.businessName <> '') AS business_name,
    last(c.email ORDER BY fetch_id, place) FILTER (c.email <> '') AS email,
    last(c.phone ORDER BY fetch_id, place) FILTER (c.phone <> '') AS phone,
    count(DISTINCT id) AS tickets, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM (SELECT *, unnest(clients) AS c, generate_subscripts(clients, 1) AS place FROM ticket_docs)
WHERE id <> 0 AND c.id <> ''
GROUP BY client_id
