-- uses: unmet, outcomes
WITH RECURSIVE lacking AS (
    SELECT DISTINCT request_id, holder, target, permission
    FROM unmet JOIN outcomes USING (request_id)
    WHERE outcome = 'denied' AND holder != '' AND target != ''
), roles AS (
    SELECT role, list(permission) AS allows FROM role_permissions GROUP BY role
), chosen AS (
    SELECT holder, target, NULL::VARCHAR AS role, list(DISTINCT permission) AS open
    FROM lacking GROUP BY holder, target
    UNION ALL
    SELECT holder, target, roles.role, [p FOR p IN open IF NOT list_contains(allows, p)]
    FROM chosen JOIN roles ON list_has_any(open, allows)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY holder, target
        ORDER BY len(list_intersect(open, allows)) DESC, len(allows), roles.role)
)
SELECT holder AS principal, role, target AS resource, count(DISTINCT request_id) AS denied_requests
FROM chosen JOIN role_permissions USING (role) JOIN lacking USING (holder, target, permission)
GROUP BY holder, role, target
