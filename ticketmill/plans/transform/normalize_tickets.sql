WITH chosen AS (SELECT * FROM ticket_docs)
SELECT * FROM ({{ticket_rows}})
