-- uses: requests, permissions
SELECT p.principal, role, resource, count(DISTINCT request_id) AS requests,
    count(DISTINCT table_name) AS tables_used, max(ts) AS last_used
FROM permissions p
LEFT JOIN (SELECT *, unnest([principal, '*']) AS grantee FROM requests WHERE principal IS NOT NULL) r
    ON p.principal = r.grantee AND starts_with(table_resource || '/', resource || '/')
WHERE permission = 'tables.getData'
GROUP BY p.principal, role, resource
