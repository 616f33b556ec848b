-- uses: messages, parts
WITH folded AS (
    SELECT *, CASE WHEN starts_with(subtype, 'query_') THEN 'query'
                   WHEN starts_with(subtype, 'matched_query') THEN 'matched_query'
                   WHEN starts_with(subtype, 'big_query_job') THEN 'job'
                   WHEN starts_with(subtype, 'result_') THEN 'result' END AS fold
    FROM parts
)
SELECT 'native' AS transport, conv_id AS source_id, seq AS message_no, 0 AS part_no,
    CASE WHEN kind = 'user' THEN 'question' WHEN kind = 'error' THEN 'error'
         WHEN kind = 'chart' THEN 'chart_' || sub_kind
         WHEN sub_kind = 'big_query_job' THEN 'job' ELSE sub_kind END AS event_kind,
    CASE event_kind
        WHEN 'question' THEN user_text
        WHEN 'error' THEN reply.error.text
        WHEN 'generated_sql' THEN reply.data.generated_sql
        WHEN 'matched_query' THEN example.natural_language_question
        WHEN 'job' THEN job.job_id
        WHEN 'result' THEN result.name
        WHEN 'chart_query' THEN reply.chart.query.data_result_name END AS text
FROM messages WHERE kind IN ('user', 'error') OR kind IN ('data', 'chart') AND sub_kind IS NOT NULL
UNION ALL
SELECT 'native', conv_id, seq, generate_subscripts(parts, 1) - 1, lower(sub_kind), unnest(parts)
FROM messages WHERE kind = 'text' AND sub_kind IS NOT NULL
UNION ALL
SELECT 'a2a', response_id, -1, 0, 'question', question FROM responses
UNION ALL
SELECT 'a2a', response_id, envelope_no, 0, 'task_state', state FROM envelopes WHERE is_bare
UNION ALL
SELECT 'a2a', response_id, envelope_no, part_no, coalesce(subtype, '?'), text
FROM folded WHERE fold IS NULL
UNION ALL
SELECT 'a2a', response_id, envelope_no, min(part_no), fold,
    first(CASE fold WHEN 'job' THEN data ->> 'jobId' ELSE text END ORDER BY part_no)
        FILTER (subtype IN ('matched_query_question', 'big_query_job', 'result_name'))
FROM folded WHERE fold IS NOT NULL GROUP BY response_id, envelope_no, fold
