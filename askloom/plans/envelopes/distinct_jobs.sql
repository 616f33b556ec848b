-- uses: mentions
SELECT job_id, count(*) OVER (PARTITION BY job_id) AS mentions, transport, source_id, message_no,
    project_id, location
FROM mentions
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY transport, source_id, message_no, part_no) = 1
