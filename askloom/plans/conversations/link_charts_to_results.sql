-- uses: messages
SELECT c.conv_id, c.seq, c.turn_no, c.result_name, r.seq AS result_seq, r.result_rows
FROM (SELECT *, reply.chart.query.data_result_name AS result_name
      FROM messages WHERE tag = 'chart/query') c
LEFT JOIN (SELECT * FROM messages WHERE tag = 'data/result' AND result.name != '') r
    ON r.conv_id = c.conv_id AND r.turn_no = c.turn_no AND r.result.name = c.result_name
    AND r.seq < c.seq
QUALIFY row_number() OVER (PARTITION BY c.conv_id, c.seq ORDER BY r.seq DESC) = 1
