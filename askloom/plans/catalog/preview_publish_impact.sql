-- uses: entries, published, requests
WITH old AS (
    SELECT agent, wording, first(sql_query ORDER BY entry_no) AS old_sql, true AS had
    FROM entries WHERE wording IS NOT NULL GROUP BY ALL
), new AS (
    SELECT name AS agent, normalized(entry.natural_language_question) AS wording,
        first(entry.sql_query ORDER BY entry_no) AS new_sql, true AS has
    FROM (SELECT name, unnest(context.example_queries) AS entry,
              generate_subscripts(context.example_queries, 1) AS entry_no FROM published)
    WHERE wording IS NOT NULL GROUP BY ALL
), demand AS (
    SELECT coalesce(agent, b.agents[1]) AS agent, normalized(question) AS wording,
        count(*) AS asks, count(DISTINCT caller) AS callers, max(ts) AS last_asked
    FROM requests LEFT JOIN conversation_bindings b USING (conv_id)
    WHERE inline_context IS NULL GROUP BY 1, 2
)
SELECT agent, wording AS question,
    CASE WHEN had AND has THEN 'changed' WHEN has THEN 'added' ELSE 'removed' END AS effect,
    old_sql, new_sql, coalesce(asks, 0) AS requests, coalesce(callers, 0) AS callers, last_asked
FROM old FULL JOIN new USING (agent, wording) LEFT JOIN demand USING (agent, wording)
WHERE effect != 'changed' OR old_sql IS DISTINCT FROM new_sql
