-- uses: envelopes
-- The events of a log that is read in one batch. Timers count whole milliseconds.
SELECT task_id, CASE WHEN bool_or(is_final) THEN 'final' ELSE 'timeout' END AS event,
    CASE WHEN bool_or(is_final)
         THEN first(state ORDER BY ingest_ts, response_id, envelope_no) FILTER (is_final)
         ELSE last(state ORDER BY ingest_ts, response_id, envelope_no) FILTER (state IS NOT NULL)
    END AS state,
    max(ingest_ts) AS last_seen
FROM envelopes
WHERE task_id != ''
GROUP BY task_id
HAVING bool_or(is_final)
    OR epoch_us(max(ingest_ts) + INTERVAL 1 HOUR) // 1000
        < (SELECT epoch_us(max(ingest_ts)) // 1000 FROM a2a_responses)
