-- uses: messages, parts
WITH texts (transport, source_id, message_no, part_no, text) AS (
    SELECT 'native', conv_id, seq, generate_subscripts(parts, 1) - 1, unnest(parts)
    FROM messages WHERE tag = 'text/FOLLOWUP_QUESTIONS'
    UNION ALL
    SELECT 'a2a', response_id, envelope_no, part_no, text FROM parts WHERE subtype = 'followup_questions'
), lists AS (
    SELECT *, TRY_CAST(text AS JSON) -> '$.recommendedQuestionsResponse.questions' AS listed,
        CASE WHEN json_type(listed) = 'ARRAY' THEN listed ->> '$[*]' ELSE [text] END AS questions
    FROM texts
)
SELECT * FROM (
    SELECT transport, source_id, message_no, part_no,
        generate_subscripts(questions, 1) - 1 AS item_no, unnest(questions) AS question
    FROM lists
) WHERE question != ''
