-- uses: messages, requests
SELECT q.turn_no, count(DISTINCT q.conv_id) AS questions, count(m.seq) AS messages_resent,
    coalesce(sum(CASE m.kind WHEN 'user' THEN strlen(m.user_text)
        WHEN 'text' THEN list_sum([strlen(part) FOR part IN m.parts]) END), 0)::BIGINT
        AS text_bytes_resent,
    count(*) FILTER (m.kind = 'user' OR m.tag = 'text/FINAL_RESPONSE') AS compact_messages,
    1 - compact_messages / nullif(messages_resent, 0) AS share_saved
FROM messages q
JOIN requests r ON r.request_id = q.request_id AND r.conv_id IS NULL
LEFT JOIN messages m ON m.conv_id = q.conv_id AND m.seq < q.seq
WHERE q.kind = 'user'
GROUP BY q.turn_no
