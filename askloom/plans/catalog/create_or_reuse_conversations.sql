SELECT conv_id, false AS created, coalesce(array_to_string(b.agents, ','), '') AS agents, created_at,
    NULL AS resource_name
FROM conversation_bindings b
UNION ALL
SELECT conv_id, true, agent, ts,
    'projects/' || billing_project || '/locations/global/conversations/' || conv_id
FROM chat_requests ANTI JOIN conversation_bindings USING (conv_id)
WHERE conv_id != '' AND agent != '' AND billing_project != ''
QUALIFY row_number() OVER (PARTITION BY conv_id ORDER BY ts, request_id) = 1
