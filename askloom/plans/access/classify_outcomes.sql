-- uses: outcomes
SELECT request_id, outcome,
    CASE outcome WHEN 'succeeded' THEN 0 WHEN 'denied' THEN 3 ELSE 1 END AS exit_code, other_errors
FROM outcomes
