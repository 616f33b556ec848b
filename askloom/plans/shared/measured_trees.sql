-- Trees with the number that their dbh states, also as a decimal so that means are exact.
SELECT *, TRY_CAST(dbh_value AS DECIMAL(30, 10)) AS dbh_exact
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(dbh, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
              AND isfinite(TRY_CAST(dbh AS DOUBLE))
             THEN TRY_CAST(dbh AS DOUBLE) END AS dbh_value
    FROM trees
)
