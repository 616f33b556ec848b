-- uses: published
SELECT name, display_name, description, last_change_id, context.system_instruction,
    coalesce(len(context.example_queries), 0) AS query_count
FROM published
