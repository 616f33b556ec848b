-- uses: messages
SELECT conv_id, seq, turn_no, row_number() OVER turn - 1 AS step_no,
    CASE WHEN turn_no > 0 THEN first(seq) OVER turn END AS question_seq
FROM messages
WINDOW turn AS (PARTITION BY conv_id, turn_no ORDER BY seq)
