-- Each valid change once, with the agent that it names.
SELECT *, change_id = min(change_id) OVER (PARTITION BY name) AS is_first,
    change_id = max(change_id) OVER (PARTITION BY name) AS is_last
FROM (
    SELECT DISTINCT *, 'projects/' || project_id || '/locations/' || coalesce(location_id, 'global')
        || '/dataAgents/' || agent_id AS name
    FROM agent_changes WHERE project_id != '' AND agent_id != ''
)
