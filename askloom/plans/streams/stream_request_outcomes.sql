-- uses: requests, errors
SELECT r.request_id, r.ts, count(origin) AS errors,
    CASE WHEN count(*) FILTER (origin = 'exception' AND is_denial) > 0 THEN 'denied'
         WHEN count(*) FILTER (origin = 'exception') > 0 THEN 'unexpected'
         WHEN count(*) FILTER (is_denial) > 0 THEN 'denied'
         ELSE 'succeeded' END AS outcome
FROM requests r LEFT JOIN errors e
    ON e.request_id = r.request_id AND e.ts BETWEEN r.ts AND r.ts + INTERVAL 300 SECONDS
GROUP BY r.request_id, r.ts
