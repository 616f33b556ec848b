-- uses: permissions
WITH needs AS (
    SELECT name AS agent, principal,
        t.project_id || '.' || t.dataset_id || '.' || t.table_id AS table_name,
        format('projects/{}/datasets/{}/tables/{}/', t.project_id, t.dataset_id, t.table_id) AS path,
        unnest(['tables.get', 'tables.getData']) AS needed
    FROM (SELECT name, unnest(published_context.tables) AS t FROM agents)
    JOIN permissions ON permission = 'dataAgents.chat' AND starts_with(name || '/', resource || '/')
)
SELECT agent, principal, table_name, string_agg(DISTINCT needed, ',' ORDER BY needed) AS missing
FROM needs n
WHERE regexp_full_match(table_name, '[^.]+\.[^.]+\.[^.]+') AND NOT EXISTS (
    FROM permissions p
    WHERE p.principal IN (n.principal, '*') AND permission = needed
      AND starts_with(path, resource || '/'))
GROUP BY ALL
