-- uses: envelopes
SELECT task_id, bool_or(is_final) AS finished,
    CASE WHEN finished
         THEN first(state ORDER BY ingest_ts, response_id, envelope_no) FILTER (is_final)
         ELSE last(state ORDER BY ingest_ts, response_id, envelope_no) FILTER (state IS NOT NULL)
    END AS state,
    count(*) AS envelopes, count(*) FILTER (kind = 'artifactUpdate') AS artifacts,
    min(ingest_ts) AS first_seen, max(ingest_ts) AS last_seen
FROM envelopes
WHERE task_id != ''
GROUP BY task_id
