-- The needs of each request that no grant meets.
-- uses: requests, permissions
WITH r AS (
    SELECT requests.*, 'projects/' || billing_project AS project,
        coalesce(agent, b.agents[1]) AS agent_name
    FROM requests LEFT JOIN conversation_bindings b USING (conv_id)
), needs (request_id, stage, permission, holder, target) AS (
    SELECT request_id, 'invoke', 'invoker', caller, service FROM r WHERE service IS NOT NULL
    UNION ALL
    SELECT request_id, 'invoke', 'tokenCreator', runtime_principal, target_principal
    FROM r WHERE stated_mode = 'impersonate'
    UNION ALL
    SELECT request_id, 'agent', 'locations.chat', principal, project
    FROM r WHERE inline_context IS NOT NULL
    UNION ALL
    SELECT request_id, 'agent', unnest(['dataAgents.get', 'dataAgents.chat']), principal, agent_name
    FROM r WHERE inline_context IS NULL
    UNION ALL
    SELECT request_id, 'agent', 'companionUser', principal, project FROM r WHERE conv_id IS NOT NULL
    UNION ALL
    SELECT request_id, 'data', 'jobs.create', principal, project FROM r
    UNION ALL
    SELECT request_id, 'data', unnest(['tables.get', 'tables.getData']), principal, table_resource
    FROM r
), met AS (
    SELECT DISTINCT request_id, n.permission
    FROM (SELECT *, unnest([holder, '*']) AS grantee FROM needs WHERE holder IS NOT NULL) n
    JOIN permissions p ON p.permission = n.permission AND p.principal = n.grantee
    WHERE starts_with(n.target || '/', p.resource || '/')
)
SELECT * FROM needs ANTI JOIN met USING (request_id, permission)
