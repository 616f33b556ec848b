-- uses: requests, errors
SELECT request_id,
    CASE WHEN count(*) FILTER (origin = 'exception' AND is_denial) > 0 THEN 'denied'
         WHEN count(*) FILTER (origin = 'exception') > 0 THEN 'unexpected'
         WHEN count(*) FILTER (is_denial) > 0 THEN 'denied'
         ELSE 'succeeded' END AS outcome,
    count(*) FILTER (origin != 'exception' AND NOT is_denial) AS other_errors
FROM requests LEFT JOIN errors USING (request_id)
GROUP BY request_id
