-- uses: messages
WITH charts AS (
    SELECT conv_id, seq, json_extract(chart, '$.data.values[*]') AS points,
        [CASE WHEN json_type(chart, path) = 'VARCHAR' THEN json_extract_string(chart, path) END
         FOR path IN ['$.mark', '$.mark.type', '$.title', '$.encoding.x.field', '$.encoding.y.field']
        ] AS texts
    FROM messages WHERE tag = 'chart/result' AND json_type(chart, '$.data.values') = 'ARRAY'
), points AS (
    SELECT conv_id, seq, generate_subscripts(points, 1) - 1 AS point_no,
        coalesce(texts[1], texts[2]) AS mark, texts[3] AS title, texts[4] AS x_field,
        texts[5] AS y_field, TRY_CAST(unnest(points) AS MAP(VARCHAR, JSON)) AS members
    FROM charts
)
SELECT * EXCLUDE (members, x, y),
    CASE WHEN json_type(x) = 'VARCHAR' THEN replace(x ->> '$', '&#39;', '''') END AS x_label,
    CASE WHEN json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN x::DOUBLE END AS x_number,
    CASE WHEN json_type(y) = 'VARCHAR' THEN replace(y ->> '$', '&#39;', '''') END AS y_label,
    CASE WHEN json_type(y) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN y::DOUBLE END AS y_number
FROM (SELECT *, members[x_field] AS x, members[y_field] AS y FROM points)
