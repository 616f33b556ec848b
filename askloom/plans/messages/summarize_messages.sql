-- uses: messages
SELECT conv_id, seq, event_type,
    CASE WHEN kind NOT IN ('text', 'error') THEN NULL
         WHEN length(one_line) > 200 THEN left(one_line, 199) || '…'
         ELSE one_line END AS preview,
    CASE WHEN tag = 'data/big_query_job' THEN job.job_id END AS job_id,
    CASE WHEN tag = 'data/big_query_job' THEN job.location END AS location,
    CASE WHEN tag = 'data/result' THEN result.name END AS name,
    CASE WHEN tag = 'data/result' THEN result_rows END AS row_count
FROM messages
WHERE kind != 'user'
