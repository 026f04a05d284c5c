WITH states AS (
    SELECT id, updated_at,
        [coalesce(status, ''), owner_team, coalesce(owner.businessName, '')] AS state
    FROM ({{distinct_versions}})
), moves AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY updated_at) AS moved
    FROM states
), numbered AS (
    SELECT *, sum(moved::INT) OVER (PARTITION BY id ORDER BY updated_at)::INT AS period_no
    FROM moves
)
SELECT id, period_no, state[1] AS status, state[2] AS owner_team, state[3] AS owner_business_name,
    min(updated_at) AS valid_from,
    lead(min(updated_at)) OVER (PARTITION BY id ORDER BY period_no) AS valid_to,
    count(*) AS versions
FROM numbered
GROUP BY id, period_no, state
