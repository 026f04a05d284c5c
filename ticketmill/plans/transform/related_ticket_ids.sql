SELECT fetch_id, id,
    coalesce(array_to_string([t.id FOR t IN parentTickets], ', '), '') AS parent_ticket_ids,
    coalesce(array_to_string([t.id FOR t IN childrenTickets], ', '), '') AS children_ticket_ids,
    CASE WHEN len(parentTickets) = 0 THEN 'Pai' ELSE 'Filho' END AS relative_tickets
FROM ticket_docs
