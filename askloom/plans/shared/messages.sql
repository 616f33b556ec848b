-- Each message once, with its turn and its position in the conversation.
-- uses: arrivals
SELECT *, (sum((kind = 'user')::INT) OVER so_far)::BIGINT AS turn_no,
    row_number() OVER so_far - 1 AS earlier
FROM (SELECT * FROM arrivals QUALIFY row_number() OVER (PARTITION BY conv_id, seq) = 1)
WINDOW so_far AS (PARTITION BY conv_id ORDER BY seq)
