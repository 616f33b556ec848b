-- Each error once, and whether it is a denial.
SELECT DISTINCT *, coalesce(regexp_matches(lower(text), 'permission denied|access denied|does not have'
    || '|bigquery\.tables\.getdata|bigquery\.jobs\.create|403'), false) AS is_denial
FROM request_errors
