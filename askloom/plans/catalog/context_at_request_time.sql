-- uses: requests, changes
SELECT request_id, agent, agent_existed, change_id, context.system_instruction,
    coalesce(len(context.example_queries), 0) AS query_count
FROM (
    SELECT request_id, agent, coalesce(c.name, a.name) IS NOT NULL AS agent_existed, change_id,
        CASE WHEN change_id IS NULL THEN a.published_context ELSE c.published_context END AS context
    FROM requests
    LEFT JOIN agents a ON a.name = agent
    LEFT JOIN changes c ON c.name = agent AND submitted_at <= ts
    WHERE agent IS NOT NULL AND inline_context IS NULL
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY submitted_at DESC, change_id DESC) = 1
)
