-- uses: lines
SELECT line_id, status, conv_id,
    row_number() OVER (PARTITION BY conv_id ORDER BY line_id) - 1 AS seq, ts, kind
FROM lines WHERE status = 'ok'
UNION ALL
SELECT line_id, status, NULL, NULL, NULL, NULL FROM lines WHERE status != 'ok'
