-- Every row of the message log with its kind, sub-kind and the content that a preview shows.
WITH kinds AS (
    SELECT conv_id, seq, request_id, ts, user_message.text AS user_text, system_message AS reply,
        CASE WHEN user_message IS NOT NULL THEN 'user'
             WHEN system_message.text IS NOT NULL THEN 'text'
             WHEN system_message.data IS NOT NULL THEN 'data'
             WHEN system_message.schema IS NOT NULL THEN 'schema'
             WHEN system_message.chart IS NOT NULL THEN 'chart'
             WHEN system_message.analysis IS NOT NULL THEN 'analysis'
             WHEN system_message.error IS NOT NULL THEN 'error'
             WHEN system_message.example_queries IS NOT NULL THEN 'example_queries'
             ELSE 'unknown' END AS kind
    FROM chat_messages
), sub_kinds AS (
    SELECT *, reply.text.parts AS parts, reply.data.result AS result,
        reply.data.big_query_job AS job, reply.data.matched_query.example_query AS example,
        CASE WHEN json_valid(reply.chart.result.vega_config)
             THEN reply.chart.result.vega_config END AS chart,
        CASE kind
            WHEN 'text' THEN reply.text.text_type
            WHEN 'data' THEN CASE
                WHEN reply.data.query IS NOT NULL THEN 'query'
                WHEN reply.data.generated_sql IS NOT NULL THEN 'generated_sql'
                WHEN reply.data.matched_query IS NOT NULL THEN 'matched_query'
                WHEN reply.data.big_query_job IS NOT NULL THEN 'big_query_job'
                WHEN reply.data.result IS NOT NULL THEN 'result' END
            WHEN 'chart' THEN CASE
                WHEN reply.chart.query IS NOT NULL THEN 'query'
                WHEN reply.chart.result IS NOT NULL THEN 'result' END
            WHEN 'schema' THEN json_keys(TRY_CAST(reply.schema AS JSON))[1]
            WHEN 'analysis' THEN json_keys(TRY_CAST(reply.analysis AS JSON))[1] END AS sub_kind
    FROM kinds
), contents AS (
    SELECT *, kind || '/' || coalesce(sub_kind, 'None') AS tag,
        CASE WHEN kind IN ('text', 'data') THEN tag ELSE nullif(kind, 'unknown') END AS event_type,
        coalesce(len(result.data), 0) AS result_rows,
        CASE WHEN kind = 'text' THEN coalesce(array_to_string(parts, ' | '), '')
             WHEN tag = 'data/generated_sql' THEN reply.data.generated_sql
             WHEN tag = 'data/matched_query' THEN coalesce(example.sql_query, '')
             WHEN tag = 'chart/result' THEN coalesce(json_extract_string(chart, '$.title'), '')
             WHEN kind = 'error' THEN coalesce(reply.error.text, '') END AS content
    FROM sub_kinds
)
SELECT *, collapsed(content) AS one_line,
    CASE WHEN length(one_line) > 140 THEN left(one_line, 139) || '…' ELSE one_line END AS preview
FROM contents
