-- The catalog after all changes, with the context that each agent had when it was created.
-- uses: changes
SELECT a.name, a.created, a.display_name, a.description, a.published_context AS first_context,
    c.change_id AS last_change_id,
    CASE WHEN c.name IS NULL THEN a.published_context ELSE c.published_context END AS context
FROM (
    SELECT name, false AS created, display_name, description, published_context FROM agents
    UNION ALL
    SELECT name, true, display_name, description, published_context
    FROM changes WHERE is_first AND name NOT IN (SELECT name FROM agents)
) a LEFT JOIN changes c ON c.name = a.name AND c.is_last
