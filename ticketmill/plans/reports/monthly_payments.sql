WITH undeleted AS ({{undeleted_tickets}}), received AS (
    SELECT id, date_trunc('month', payment_entry_date)::DATE AS payment_month,
        entry_value AS down, 0::DOUBLE AS rest
    FROM undeleted
    UNION ALL
    SELECT id, date_trunc('month', final_payment_date)::DATE, 0, final_payment_value FROM undeleted
)
SELECT payment_month, count(*) AS payments, count(DISTINCT id) AS tickets, sum(down) AS entry_total,
    sum(rest) AS final_total, sum(sum(down + rest)) OVER (ORDER BY payment_month) AS running_total
FROM received
WHERE payment_month IS NOT NULL AND isfinite(down + rest)
GROUP BY payment_month
