-- uses: messages, parts, requests
WITH turns (transport, request_id, verified) AS (
    SELECT 'native', first(request_id ORDER BY seq), bool_or(tag = 'data/matched_query')
    FROM messages WHERE turn_no > 0 GROUP BY conv_id, turn_no
    UNION ALL
    SELECT DISTINCT 'a2a', request_id,
        request_id IN (SELECT request_id FROM parts WHERE subtype = 'matched_query_question')
    FROM responses
)
SELECT t.transport, agent, count(*) AS turns, count(*) FILTER (verified) AS verified_turns,
    verified_turns / count(*) AS verified_rate
FROM turns t LEFT JOIN requests USING (request_id)
GROUP BY t.transport, agent
