-- uses: messages
WITH result_rows AS (
    SELECT conv_id, seq, result.name AS result_name, result.schema.fields,
        unnest(result.data) AS entries, generate_subscripts(result.data, 1) - 1 AS row_no
    FROM messages WHERE tag = 'data/result'
)
SELECT conv_id, seq, row_no, col_no, result_name, field.name AS column_name,
    field.type_ AS column_type, entries[field.name] AS value
FROM (SELECT *, unnest(fields) AS field, generate_subscripts(fields, 1) - 1 AS col_no
      FROM result_rows)
