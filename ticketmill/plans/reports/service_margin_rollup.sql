SELECT CASE WHEN warranty IS NOT NULL THEN 'detail'
        WHEN service_first_level IS NOT NULL THEN 'service' ELSE 'total' END AS level,
    service_first_level, warranty, count(*) AS tickets,
    count(*) FILTER (real_client_charge < service_cost) AS loss_tickets,
    sum(real_client_charge) AS charged, sum(service_cost) AS cost,
    CASE WHEN charged >= 0.01 THEN (charged - cost) / charged END AS margin_share
FROM ({{undeleted_tickets}})
WHERE isfinite(real_client_charge) AND isfinite(service_cost)
GROUP BY ROLLUP (service_first_level, warranty)
HAVING count(*) > 0
