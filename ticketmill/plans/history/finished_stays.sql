-- From "states": each stay in one state that another state has ended.
SELECT id, state, lead(state) OVER by_time AS next_state,
    date_diff('microsecond', updated_at, lead(updated_at) OVER by_time) / 3.6e9 AS hours
FROM (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY updated_at)
)
WINDOW by_time AS (PARTITION BY id ORDER BY updated_at)
QUALIFY next_state IS NOT NULL
