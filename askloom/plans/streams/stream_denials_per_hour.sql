-- uses: errors
SELECT time_bucket(INTERVAL 1 HOUR, ts, 'UTC') AS hour_start, origin, count(*) AS errors,
    count(*) FILTER (is_denial) AS denials,
    count(DISTINCT request_id) FILTER (is_denial) AS denied_requests
FROM errors
GROUP BY hour_start, origin
