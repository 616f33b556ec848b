-- uses: unmet
SELECT request_id, principal,
    count(*) FILTER (stage = 'invoke') = 0 AS invoke_ok,
    count(*) FILTER (stage = 'agent') = 0 AS agent_ok,
    count(*) FILTER (stage = 'data') = 0 AS data_ok,
    coalesce(string_agg(permission, ',' ORDER BY permission), '') AS missing
FROM requests LEFT JOIN unmet USING (request_id)
GROUP BY request_id, principal
