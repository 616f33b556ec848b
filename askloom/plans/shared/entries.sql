-- One row per verified query of a stored agent.
SELECT agent, entry_no, tables, entry.natural_language_question AS entry_question, entry.sql_query,
    normalized(entry.natural_language_question) AS wording
FROM (
    SELECT name AS agent, published_context.tables,
        unnest(published_context.example_queries) AS entry,
        generate_subscripts(published_context.example_queries, 1) - 1 AS entry_no
    FROM agents
)
