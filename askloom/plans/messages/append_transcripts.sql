-- uses: messages, lines
SELECT conv_id, seq, NULL::BIGINT AS line_id, request_id, kind FROM messages
UNION ALL
SELECT conv_id, coalesce(last_seq, -1) + row_number() OVER (PARTITION BY conv_id ORDER BY line_id),
    line_id, request_id, kind
FROM lines
LEFT JOIN (SELECT conv_id, max(seq) AS last_seq FROM chat_messages GROUP BY conv_id) USING (conv_id)
WHERE status = 'ok'
