-- A lambda from time text to local time.
lambda t: CASE
    WHEN regexp_full_match(upper(t), '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?'
        || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?') AND t[1:4] BETWEEN '1678' AND '2261'
    THEN try_cast(t[1:10] || ' ' || coalesce(nullif(t[12:19], ''), '00:00:00') AS TIMESTAMP)
        + to_microseconds(rpad(regexp_extract(t, '\.(\d+)', 1), 6, '0')::BIGINT)
        - to_minutes(CASE WHEN regexp_matches(t, '[+-]\d\d:\d\d$')
            THEN (t[-6] || '1')::INT * (t[-5:-4]::INT * 60 + t[-2:]::INT) ELSE 0 END)
        - INTERVAL 3 HOURS
END
