-- uses: requests, mentions
SELECT billing_project, principal, count(DISTINCT request_id) AS requests,
    count(DISTINCT caller) AS callers, count(job_id) AS job_mentions, count(DISTINCT job_id) AS jobs
FROM requests LEFT JOIN mentions USING (request_id)
GROUP BY billing_project, principal
