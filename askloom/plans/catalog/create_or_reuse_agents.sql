-- uses: published
SELECT name, created, display_name, description, first_context.system_instruction,
    coalesce(len(first_context.example_queries), 0) AS query_count,
    (SELECT count(*) FROM changes c WHERE c.name = p.name) - created::INT AS reuses,
    coalesce(first_context.example_queries, []) IS DISTINCT FROM coalesce(context.example_queries, [])
        AS outdated
FROM published p
