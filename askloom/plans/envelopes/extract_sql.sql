-- uses: messages, parts
WITH carriers (transport, source_id, message_no, part_no, origin, text) AS (
    SELECT 'native', conv_id, seq, 0, 'generated', reply.data.generated_sql
    FROM messages WHERE tag = 'data/generated_sql'
    UNION ALL
    SELECT 'native', conv_id, seq, 0, 'matched', example.sql_query
    FROM messages WHERE tag = 'data/matched_query'
    UNION ALL
    SELECT 'native', conv_id, seq, 1, 'thought', parts[2]
    FROM messages WHERE tag = 'text/THOUGHT' AND parts[1] = 'Running a query' AND len(parts) > 1
    UNION ALL
    SELECT 'a2a', response_id, envelope_no, part_no,
        CASE subtype WHEN 'generated_sql' THEN 'generated' WHEN 'matched_query_sql' THEN 'matched'
            ELSE 'thought' END, text
    FROM parts
    WHERE subtype IN ('generated_sql', 'matched_query_sql')
       OR part_no = 1 AND (part_list[1] ->> 'text') = 'Running a query'
), opened AS (
    SELECT *, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS blanks,
        regexp_replace(trim(text, blanks), '^Executing: ', '') AS rest
    FROM carriers
)
SELECT transport, source_id, message_no, part_no, origin,
    nullif(trim(CASE WHEN rest LIKE '```sql%```' THEN rest[7:-4]
                     WHEN rest LIKE '```%```' THEN rest[4:-4] ELSE rest END, blanks), '') AS sql_text
FROM opened
