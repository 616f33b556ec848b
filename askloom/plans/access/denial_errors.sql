SELECT request_id, ts, origin,
    [m FOR m IN ['permission denied', 'access denied', 'does not have', 'bigquery.tables.getdata',
                 'bigquery.jobs.create', '403'] IF contains(lower(text), m)][1] AS marker,
    left(text, 200) AS excerpt
FROM request_errors
WHERE marker IS NOT NULL
