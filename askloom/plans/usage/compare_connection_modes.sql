-- uses: requests, messages, parts
SELECT (ts AT TIME ZONE 'UTC')::DATE AS utc_day,
    CASE WHEN transport = 'a2a' THEN 'a2a' WHEN service IS NOT NULL THEN 'hosted'
         WHEN inline_context IS NOT NULL THEN 'inline' WHEN conv_id IS NOT NULL THEN 'conversation'
         ELSE 'agent' END AS approach,
    count(*) AS requests, count(DISTINCT caller) AS callers,
    count(*) FILTER (request_id IN (
        SELECT request_id FROM messages WHERE tag = 'text/FINAL_RESPONSE'
        UNION SELECT request_id FROM parts WHERE subtype = 'final_response')) AS answered,
    count(*) FILTER (request_id IN (
        SELECT request_id FROM messages WHERE tag = 'data/matched_query'
        UNION SELECT request_id FROM parts WHERE subtype = 'matched_query_question')) AS verified,
    count(*) FILTER (request_id IN (
        SELECT request_id FROM request_errors WHERE origin = 'exception')) AS failed
FROM requests
GROUP BY utc_day, approach
