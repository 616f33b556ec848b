-- uses: published, requests, messages
SELECT request_id, agent, name IS NOT NULL AS agent_found,
    CASE WHEN name IS NOT NULL THEN coalesce(len(context.example_queries), 0) END AS query_count,
    first(earlier ORDER BY m.conv_id, seq) FILTER (kind = 'user') AS history_len,
    count(*) FILTER (kind != 'user') AS replies,
    count(*) FILTER (tag = 'data/matched_query') > 0 AS verified,
    coalesce(sum(result_rows) FILTER (tag = 'data/result'), 0)::BIGINT AS result_rows
FROM requests r LEFT JOIN published ON name = agent LEFT JOIN messages m USING (request_id)
WHERE transport = 'native' AND agent IS NOT NULL
  AND service IS NULL AND inline_context IS NULL AND r.conv_id IS NULL
GROUP BY ALL
