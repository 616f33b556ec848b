-- uses: messages
SELECT conv_id, count(*) AS messages, max(turn_no) AS turns, max(seq) AS last_seq,
    first(user_text ORDER BY seq DESC) FILTER (kind = 'user') AS last_question,
    first(result.name ORDER BY seq DESC) FILTER (tag = 'data/result') AS last_result_name,
    first(result_rows ORDER BY seq DESC) FILTER (tag = 'data/result') AS last_result_rows
FROM messages
GROUP BY conv_id
