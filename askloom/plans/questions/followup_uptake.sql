-- uses: messages
WITH suggestions AS (
    SELECT conv_id, turn_no + 1 AS turn_no, unnest(parts) AS part,
        generate_subscripts(parts, 1) - 1 AS part_no
    FROM messages WHERE tag = 'text/FOLLOWUP_QUESTIONS'
)
SELECT part_no, count(*) AS offered, count(seq) AS continued,
    count(*) FILTER (normalized(part) = normalized(user_text)) AS taken,
    taken / offered AS uptake_rate
FROM suggestions LEFT JOIN (SELECT * FROM messages WHERE kind = 'user') USING (conv_id, turn_no)
WHERE normalized(part) IS NOT NULL
GROUP BY part_no
