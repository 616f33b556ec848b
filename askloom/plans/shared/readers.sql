-- The principals that may read each table that requests name; '*' stands for everybody.
-- uses: requests, permissions
SELECT table_name, list(DISTINCT coalesce(p.principal, '')) AS may_read
FROM (SELECT DISTINCT table_name, table_resource FROM requests WHERE table_resource IS NOT NULL)
LEFT JOIN (SELECT * FROM permissions WHERE permission = 'tables.getData') p
    ON starts_with(table_resource || '/', p.resource || '/')
GROUP BY table_name
