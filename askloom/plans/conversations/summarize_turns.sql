-- uses: messages
SELECT conv_id, turn_no, max(user_text) AS question, count(*) - 1 AS event_count,
    coalesce(string_agg(concat_ws(' ', coalesce(event_type, 'None'), nullif(
        CASE tag WHEN 'data/big_query_job' THEN job.job_id WHEN 'data/result' THEN result.name END, '')),
        chr(10) ORDER BY seq) FILTER (kind != 'user'), '') AS trace
FROM messages
WHERE turn_no > 0
GROUP BY conv_id, turn_no
