-- uses: messages
SELECT job.destination_table.project_id || '.' || job.destination_table.dataset_id
        || '.' || job.destination_table.table_id AS destination,
    count(DISTINCT job.job_id) AS jobs, count(DISTINCT conv_id) AS conversations,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM messages
WHERE tag = 'data/big_query_job' AND job.job_id != '' AND destination IS NOT NULL
GROUP BY destination
HAVING jobs > 1
