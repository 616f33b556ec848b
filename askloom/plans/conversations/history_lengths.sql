-- uses: messages
SELECT conv_id, seq, turn_no, earlier AS history_len,
    coalesce(sum((kind = 'user' OR tag = 'text/FINAL_RESPONSE')::INT) OVER history, 0)::BIGINT
        AS compact_len,
    coalesce(sum(CASE kind WHEN 'user' THEN strlen(user_text)
                           WHEN 'text' THEN list_sum([strlen(part) FOR part IN parts]) END)
        OVER history, 0)::BIGINT AS history_bytes
FROM messages
WINDOW history AS (PARTITION BY conv_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY kind = 'user'
