WITH cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::TEXT FROM stored_tickets)
    UNPIVOT INCLUDE NULLS (cell FOR cell_column IN (COLUMNS(*)))
), typed AS (
    SELECT column_name, column_type, cell_column,
        if(column_type = 'DOUBLE', (nullif(try_cast(cell AS DOUBLE), 'NaN') + 0)::TEXT, cell)
            AS cell
    FROM (DESCRIBE stored_tickets)
    LEFT JOIN cells ON cell_column = column_name
)
SELECT column_name, count(cell_column) AS total_rows, total_rows - count(cell) AS null_count,
    count(*) FILTER (cell = '') AS blank_count, count(DISTINCT nullif(cell, '')) AS distinct_values,
    max(length(cell)::INT) FILTER (column_type = 'VARCHAR') AS max_length
FROM typed
GROUP BY column_name
