-- uses: responses, requests
SELECT split_part(context_id, '/', 2) AS project_id, split_part(context_id, '/', 4) AS location_id,
    split_part(context_id, '/', 6) AS conv_id,
    count(*) AS responses, count(DISTINCT request_id) AS turns,
    min(ingest_ts) AS first_ts, max(ingest_ts) AS last_ts,
    first(a.question ORDER BY ingest_ts, response_id) AS first_question,
    count(DISTINCT request_id) FILTER (r.conv_id = split_part(context_id, '/', 6)) AS rejoined,
    count(DISTINCT request_id) FILTER (r.conv_id != split_part(context_id, '/', 6)) AS strayed
FROM responses a LEFT JOIN requests r USING (request_id)
WHERE regexp_full_match(context_id, 'projects/[^/]+/locations/[^/]+/conversations/[^/]+')
GROUP BY context_id
