-- One row per envelope of a readable response.
-- uses: responses
WITH unnested AS (
    SELECT * EXCLUDE (envelope_list), unnest(envelope_list) AS envelope,
        generate_subscripts(envelope_list, 1) - 1 AS envelope_no
    FROM responses
), kinds AS (
    SELECT *, coalesce([name FOR name IN ['task', 'statusUpdate', 'artifactUpdate']
                        IF json_type(envelope -> name) = 'OBJECT'][1], 'other') AS kind
    FROM unnested
), members AS (
    SELECT *, CASE WHEN kind != 'other' THEN json_extract(envelope, kind) END AS member FROM kinds
)
SELECT * EXCLUDE (envelope, member),
    json_extract_string(member, CASE kind WHEN 'task' THEN '$.id' ELSE '$.taskId' END) AS task_id,
    CASE WHEN kind != 'artifactUpdate' THEN member ->> '$.status.state' END AS state,
    coalesce(kind = 'statusUpdate' AND (member -> '$.final') = 'true', false) AS is_final,
    kind = 'task' OR kind = 'statusUpdate' AND (member ->> '$.status.message') IS NULL AS is_bare,
    CASE kind WHEN 'artifactUpdate' THEN member ->> '$.artifact.name' END AS artifact_name,
    CASE kind WHEN 'statusUpdate' THEN json_extract(member, '$.status.message.content[*]')
              WHEN 'artifactUpdate' THEN json_extract(member, '$.artifact.parts[*]') END AS part_list
FROM members
