-- uses: messages
SELECT q.conv_id, q.turn_no,
    row_number() OVER (PARTITION BY q.conv_id, q.turn_no ORDER BY m.seq) - 1 AS payload_no, m.seq,
    CASE m.kind WHEN 'user' THEN 'user' ELSE 'agent' END AS speaker,
    CASE m.kind WHEN 'user' THEN m.user_text
        ELSE coalesce(array_to_string(m.parts, chr(10)), '') END AS text
FROM messages q
JOIN messages m ON m.conv_id = q.conv_id AND m.seq <= q.seq AND m.turn_no >= q.turn_no - 2
WHERE q.kind = 'user' AND (m.kind = 'user' OR m.tag = 'text/FINAL_RESPONSE')
