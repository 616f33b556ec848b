-- Each raw line once, with its status and kind. Types are checked for the top-level fields.
WITH parsed AS (
    SELECT DISTINCT line_id, request_id, TRY_CAST(payload AS JSON) AS line FROM message_lines
), described AS (
    SELECT *, line ->> 'conv_id' AS conv_id, (line ->> 'user_message') IS NOT NULL AS is_user,
        len([1 FOR name IN ['timestamp', 'user_message', 'system_message']
             IF json_type(line -> name) NOT IN ('OBJECT', 'NULL')]) AS misfits
    FROM parsed
)
SELECT line_id, request_id, conv_id,
    CASE WHEN json_type(line) IS DISTINCT FROM 'OBJECT' OR misfits > 0
           OR json_type(line -> 'conv_id') NOT IN ('VARCHAR', 'NULL') THEN 'malformed'
         WHEN coalesce(conv_id, '') = '' THEN 'incomplete'
         WHEN NOT is_user AND (line ->> 'system_message') IS NULL THEN 'incomplete'
         ELSE 'ok' END AS status,
    make_timestamptz(TRY_CAST(line ->> '$.timestamp.seconds' AS BIGINT) * 1000000
        + coalesce(TRY_CAST(line ->> '$.timestamp.nanos' AS BIGINT), 0) // 1000) AS ts,
    CASE WHEN is_user THEN 'user' ELSE coalesce(
        [name FOR name IN ['text', 'data', 'schema', 'chart', 'analysis', 'error', 'example_queries']
         IF (line -> 'system_message' ->> name) IS NOT NULL][1], 'unknown') END AS kind
FROM described
