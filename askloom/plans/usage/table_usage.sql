-- uses: requests, messages
WITH uses (name, request_id, caller) AS (
    SELECT table_name, request_id, caller FROM requests
    UNION ALL
    SELECT t.project_id || '.' || t.dataset_id || '.' || t.table_id, NULL, NULL
    FROM (SELECT unnest(reply.data.query.datasources).bigquery_table_reference AS t
          FROM messages WHERE tag = 'data/query')
)
SELECT table_name, string_split(table_name, '.')[1] AS project_id,
    string_split(table_name, '.')[2] AS dataset_id, string_split(table_name, '.')[3] AS table_id,
    count(request_id) AS requests, count(DISTINCT caller) AS callers,
    count(*) - count(request_id) AS datasource_mentions
FROM (SELECT *, CASE WHEN regexp_full_match(name, '[^.]+\.[^.]+\.[^.]+') THEN name END AS table_name
      FROM uses)
GROUP BY table_name
