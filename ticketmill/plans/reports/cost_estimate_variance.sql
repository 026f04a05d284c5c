SELECT category, count(estimate) AS compared, count(*) - compared AS unreadable,
    count(*) FILTER (service_cost > estimate) AS overruns, sum(estimate) AS estimated_total,
    sum(service_cost) FILTER (estimate IS NOT NULL) AS actual_total,
    avg(abs(service_cost - estimate)) AS mean_abs_error
FROM (
    SELECT category, service_cost, list_transform(
        list_transform([replace(estimated_service_cost, 'R$', '')], {{trim_white_space}}),
        {{read_number}})[1] AS estimate
    FROM ({{undeleted_tickets}})
    WHERE isfinite(service_cost) AND service_cost > 0 AND estimated_service_cost <> ''
)
GROUP BY category
