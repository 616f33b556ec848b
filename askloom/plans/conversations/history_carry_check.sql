-- uses: messages
WITH turns AS (
    SELECT conv_id, turn_no, lower(max(user_text)) AS question,
        list(reply.data.generated_sql) FILTER (tag = 'data/generated_sql') AS statements
    FROM messages WHERE turn_no > 1 GROUP BY conv_id, turn_no HAVING len(statements) > 0
), fields AS (
    SELECT conv_id, turn_no, result.data, unnest(result.schema.fields) AS field
    FROM messages WHERE tag = 'data/result'
), offered AS (
    SELECT DISTINCT conv_id, turn_no + 1 AS turn_no, entries[field.name] AS value
    FROM (SELECT *, unnest(data) AS entries FROM fields WHERE field.type_ = 'STRING')
    WHERE value != ''
), judged AS (
    SELECT conv_id, turn_no, value,
        len([1 FOR s IN statements
             IF contains(s, '''' || value || '''') OR contains(s, '"' || value || '"')]) > 0
        AND NOT coalesce(contains(question, lower(value)), false) AS is_carried
    FROM turns LEFT JOIN offered USING (conv_id, turn_no)
)
SELECT conv_id, turn_no, count(value) AS candidates, count(*) FILTER (is_carried) AS carried_values,
    min(value) FILTER (is_carried) AS first_value, carried_values > 0 AS carried
FROM judged GROUP BY conv_id, turn_no
