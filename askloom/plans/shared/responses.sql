-- Each response once, with its list of envelopes if the body is readable.
-- The bytes are decoded one UTF-8 sequence at a time, with U+FFFD for an invalid one.
WITH texts AS (
    SELECT DISTINCT * EXCLUDE (body),
        TRY_CAST(array_to_string([
            coalesce(TRY(decode(unhex(run))), chr(65533))
            FOR run IN regexp_extract_all(hex(body),
                '(?:[0-7].)+|[CD].(?:[89AB].)?|E.(?:[89AB].){0,2}|F[0-4](?:[89AB].){0,3}|..')
        ], '') AS JSON) AS document
    FROM a2a_responses
), lists AS (
    SELECT *, CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]') END AS items
    FROM texts
)
SELECT * EXCLUDE (document, items),
    CASE WHEN len([1 FOR item IN items IF json_type(item) IS DISTINCT FROM 'OBJECT']) = 0
         THEN items END AS envelope_list,
    [id FOR id IN flatten([
        [e ->> '$.task.contextId', e ->> '$.statusUpdate.contextId', e ->> '$.artifactUpdate.contextId']
        FOR e IN envelope_list]) IF id != ''][1] AS context_id
FROM lists
