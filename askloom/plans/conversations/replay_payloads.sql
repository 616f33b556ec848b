-- uses: messages, requests
SELECT q.conv_id, q.seq AS question_seq,
    row_number() OVER (PARTITION BY q.conv_id, q.seq ORDER BY m.seq) - 1 AS payload_no, m.seq, m.kind
FROM messages q
JOIN requests r ON r.request_id = q.request_id
JOIN messages m ON m.conv_id = q.conv_id AND m.seq <= q.seq
WHERE q.kind = 'user' AND (r.conv_id IS NULL OR m.seq = q.seq)
