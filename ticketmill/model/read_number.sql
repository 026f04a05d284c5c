-- A lambda from trimmed text with a decimal comma or point to a finite double.
lambda t: CASE
    WHEN regexp_full_match(t, '[+-]?(\d+[.,]?\d*|[.,]\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast(replace(t, ',', '.') AS DOUBLE))
    THEN try_cast(replace(t, ',', '.') AS DOUBLE)
END
