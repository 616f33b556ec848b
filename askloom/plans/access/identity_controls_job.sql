-- uses: readers, outcomes
WITH controls AS (
    SELECT table_name, outcome, list_has_any(may_read, [caller, '*']) AS caller_reads,
        CASE WHEN extra_principal IS NULL THEN CASE WHEN caller_reads THEN 'A' ELSE 'B' END
             WHEN caller_reads != list_has_any(may_read, [extra_principal, '*'])
             THEN CASE WHEN caller_reads THEN 'D' ELSE 'C' END END AS control
    FROM requests JOIN readers USING (table_name) JOIN outcomes USING (request_id)
    WHERE service IS NULL AND caller IS NOT NULL AND inline_context IS NOT NULL
)
SELECT table_name,
    count(*) FILTER (control = 'A') AS a_runs, count(*) FILTER (control = 'B') AS b_runs,
    count(*) FILTER (control = 'C') AS c_runs, count(*) FILTER (control = 'D') AS d_runs,
    count(*) FILTER (outcome != CASE WHEN caller_reads THEN 'succeeded' ELSE 'denied' END)
        AS deviations,
    count(DISTINCT control) = 4 AND deviations = 0 AS proven
FROM controls WHERE control IS NOT NULL
GROUP BY table_name
