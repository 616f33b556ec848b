-- uses: parts
WITH described AS (
    SELECT *, collapsed(text) AS one_line,
        array_to_string([k || '=' || coalesce(data ->> k, 'None') FOR k IN json_keys(data)], ' ')
            AS pairs,
        collapsed(pairs) AS data_line,
        CASE WHEN text != '' AND length(one_line) > 140 THEN left(one_line, 139) || '…'
             WHEN text != '' THEN one_line
             WHEN list_has_all(json_keys(data), ['projectId', 'datasetId', 'tableId']) THEN
                 coalesce(data ->> 'projectId', 'None') || '.' || coalesce(data ->> 'datasetId', 'None')
                 || '.' || coalesce(data ->> 'tableId', 'None')
             WHEN list_contains(json_keys(data), 'jobId') THEN
                 'job_id=' || coalesce(data ->> 'jobId', 'None')
                 || ' location=' || coalesce(data ->> 'location', 'None')
             WHEN len(json_keys(data)) > 0 THEN NULL
             ELSE '(empty)' END AS value
    FROM parts
)
SELECT response_id, envelope_no, part_no,
    CASE kind WHEN 'statusUpdate' THEN 'STATUS' ELSE 'ARTIFACT' END AS label,
    NULL AS state, NULL AS is_final, artifact_name, coalesce(subtype, '?') AS subtype, value,
    CASE WHEN value IS NOT NULL THEN NULL
         WHEN length(data_line) > 140 THEN left(data_line, 139) || '…'
         ELSE data_line END AS data_preview
FROM described
UNION ALL
SELECT response_id, envelope_no, 0, CASE kind WHEN 'task' THEN 'TASK' ELSE 'STATUS' END,
    state, CASE kind WHEN 'statusUpdate' THEN is_final END, NULL, NULL, NULL, NULL
FROM envelopes WHERE is_bare
