-- uses: messages
SELECT conv_id, seq, coalesce(reply.group_id, 0) AS group_id, kind, sub_kind, preview,
    CASE tag WHEN 'data/matched_query' THEN example.natural_language_question
             WHEN 'data/big_query_job' THEN job.job_id
             WHEN 'data/result' THEN result.name
             WHEN 'chart/query' THEN reply.chart.query.data_result_name END AS name,
    CASE WHEN kind = 'text' THEN coalesce(len(parts), 0)
         WHEN tag = 'data/query' THEN coalesce(len(reply.data.query.datasources), 0)
         WHEN tag = 'data/result' THEN result_rows
         WHEN tag = 'chart/result' THEN coalesce(octet_length(reply.chart.result.image.data), 0)
    END AS item_count,
    coalesce(len(reply.citation.sources), 0) AS sources,
    CASE WHEN sources > 0 THEN coalesce(len(reply.citation.anchors), 0) ELSE 0 END AS anchors
FROM messages
WHERE kind != 'user'
