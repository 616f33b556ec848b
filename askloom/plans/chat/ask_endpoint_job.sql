-- uses: requests, messages
WITH exceptions AS (
    SELECT request_id, origin, text FROM request_errors WHERE origin = 'exception'
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ts, text NULLS LAST) = 1
), replies AS (
    SELECT request_id, count(*) AS reply_count,
        string_agg(coalesce(event_type, 'None'), ',' ORDER BY conv_id, seq) AS reply_types
    FROM messages WHERE kind != 'user' GROUP BY request_id
)
SELECT request_id, coalesce(question, 'Which species of tree is most prevalent?') AS question,
    stated_mode AS identity_mode,
    CASE WHEN coalesce(billing_project, '') = '' OR coalesce(agent, '') = '' THEN 500
         WHEN stated_mode = 'end_user' AND has_user_token IS NOT TRUE THEN 400
         WHEN stated_mode = 'impersonate' AND principal IS NULL THEN 400
         WHEN origin IS NOT NULL THEN 502
         ELSE 200 END AS http_status,
    CASE WHEN http_status = 502 THEN text END AS error_text,
    CASE WHEN http_status = 200 THEN coalesce(reply_count, 0) END AS event_count,
    CASE WHEN http_status = 200 THEN coalesce(reply_types, '') END AS event_types
FROM requests LEFT JOIN exceptions USING (request_id) LEFT JOIN replies USING (request_id)
WHERE service IS NOT NULL
