-- uses: permissions
SELECT principal, permission, resource, count(*) AS role_count, min(role) AS first_role
FROM permissions
GROUP BY principal, permission, resource
