SELECT DISTINCT principal, role, resource, permission
FROM role_grants JOIN role_permissions USING (role)
