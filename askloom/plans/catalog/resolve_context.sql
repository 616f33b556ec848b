-- uses: requests
WITH located AS (
    SELECT request_id, TRY_CAST(inline_context AS JSON) AS own,
        CASE WHEN inline_context IS NOT NULL THEN 'inline' WHEN agent IS NOT NULL THEN 'agent'
             WHEN conv_id IS NOT NULL THEN 'conversation' ELSE 'none' END AS context_source,
        CASE context_source WHEN 'agent' THEN agent WHEN 'conversation' THEN b.agents[1] END AS agent_name
    FROM requests LEFT JOIN conversation_bindings b USING (conv_id)
)
SELECT request_id, context_source, agent_name,
    coalesce(json_type(context) = 'OBJECT', false) AS resolved,
    context ->> 'system_instruction' AS system_instruction,
    CASE WHEN resolved THEN coalesce(json_array_length(context, 'tables'), 0) END::BIGINT AS table_count,
    CASE WHEN resolved THEN coalesce(json_array_length(context, 'example_queries'), 0) END::BIGINT
        AS query_count
FROM (SELECT *, coalesce(own, to_json(published_context)) AS context
      FROM located LEFT JOIN agents ON name = agent_name)
