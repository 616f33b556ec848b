-- uses: published, requests, messages
WITH in_use AS (
    SELECT conv_id, count(*) AS requests,
        first(agent ORDER BY ts, request_id) FILTER (agent IS NOT NULL) AS named_agent
    FROM requests WHERE transport = 'native' AND conv_id IS NOT NULL GROUP BY conv_id
), bound AS (
    SELECT conv_id, b.created_at IS NULL AS created,
        CASE WHEN created THEN named_agent ELSE b.agents[1] END AS agent, requests
    FROM in_use LEFT JOIN conversation_bindings b USING (conv_id)
)
SELECT conv_id, b.created, agent, name IS NOT NULL AS agent_found, requests, count(seq) AS messages,
    count(*) FILTER (kind = 'user') AS turns, count(*) FILTER (tag = 'data/matched_query') AS matches,
    first(user_text ORDER BY seq DESC) FILTER (kind = 'user') AS last_question
FROM bound b LEFT JOIN published ON name = agent LEFT JOIN messages USING (conv_id)
GROUP BY ALL
