-- uses: messages, envelopes
WITH thoughts (transport, source_id, turn_no, message_no, title, body) AS (
    SELECT 'native', conv_id, turn_no, seq, parts[1], parts[2] FROM messages WHERE tag = 'text/THOUGHT'
    UNION ALL
    SELECT 'a2a', response_id, 0, envelope_no, part_list[1] ->> 'text', part_list[2] ->> 'text'
    FROM envelopes WHERE (part_list[1] ->> '$.metadata.gda_message.subType') = 'thought'
), paired AS (
    SELECT *, coalesce(lead(title) OVER turn = 'Query execution completed', false) AS completed,
        regexp_extract(lead(body) OVER turn, '^Query returned (\d+) rows? in (\d+(?:\.\d+)?)s\.$',
            ['row_count', 'seconds']) AS report
    FROM thoughts
    WINDOW turn AS (PARTITION BY transport, source_id, turn_no ORDER BY message_no)
)
SELECT transport, source_id, message_no, completed,
    CASE WHEN completed THEN TRY_CAST(report.row_count AS BIGINT) END AS row_count,
    CASE WHEN completed THEN TRY_CAST(report.seconds AS DOUBLE) END AS seconds
FROM paired WHERE title = 'Running a query'
