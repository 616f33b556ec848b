-- uses: requests
WITH hosted AS (
    SELECT * FROM requests WHERE service IS NOT NULL AND billing_project != '' AND principal IS NOT NULL
), wanted (principal, role, resource) AS (
    SELECT principal, unnest(['roles/dataAgentUser', 'roles/jobUser', 'roles/dataViewer']),
        'projects/' || billing_project
    FROM hosted
    UNION
    SELECT caller, 'roles/invoker', service FROM hosted
    UNION
    SELECT runtime_principal, 'roles/tokenCreator', target_principal
    FROM hosted WHERE stated_mode = 'impersonate'
)
SELECT DISTINCT principal, role, resource, false AS added FROM role_grants
UNION ALL
SELECT *, true FROM wanted ANTI JOIN role_grants USING (principal, role, resource)
WHERE principal IS NOT NULL
