WITH incoming AS (
    SELECT * FROM staged_tickets QUALIFY load_id = max(load_id) OVER (PARTITION BY id)
), pairs AS (
    SELECT i.id, load_id, s.id IS NULL AS is_new, s.status AS old_status, i.status AS new_status,
        to_json(s) AS old_row, to_json(i) AS new_row
    FROM incoming i
    LEFT JOIN stored_tickets s ON s.id = i.id
), compared AS (
    SELECT *, [
        k FOR k IN json_keys(old_row)
        IF json_extract_string(old_row, k) IS DISTINCT FROM json_extract_string(new_row, k)
    ] AS differing
    FROM pairs
)
SELECT id, load_id, if(is_new, 'insert', 'update') AS action,
    if(is_new, '', array_to_string(differing, ',')) AS changed_columns, old_status, new_status
FROM compared
WHERE is_new OR len(differing) > 0
