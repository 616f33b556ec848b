-- Every message or part that names a warehouse job.
-- uses: messages, parts
SELECT * FROM (
    SELECT 'native' AS transport, conv_id AS source_id, seq AS message_no, 0 AS part_no, request_id,
        job.job_id, job.project_id, job.location
    FROM messages WHERE tag = 'data/big_query_job'
    UNION ALL
    SELECT 'a2a', response_id, envelope_no, part_no, request_id,
        data ->> 'jobId', data ->> 'projectId', data ->> 'location'
    FROM parts WHERE subtype = 'big_query_job'
) WHERE job_id != ''
