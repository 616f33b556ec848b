-- uses: published
SELECT name,
    CASE WHEN created THEN 'created' WHEN last_change_id IS NULL THEN 'kept' ELSE 'updated' END AS action,
    display_name, description, context.system_instruction,
    coalesce(len(context.tables), 0) AS table_count,
    coalesce(len(context.example_queries), 0) AS query_count
FROM published
