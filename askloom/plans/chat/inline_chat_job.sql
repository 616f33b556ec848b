-- uses: requests, messages
WITH contexts AS (
    SELECT request_id, TRY_CAST(inline_context AS JSON) AS context,
        coalesce(json_array_length(context, '$.tables'), 0)::BIGINT AS table_count,
        CASE WHEN table_count > 0 THEN coalesce(json_array_length(context, '$.example_queries'), 0)
             ELSE 0 END::BIGINT AS query_count
    FROM requests WHERE transport = 'native' AND inline_context IS NOT NULL
)
SELECT request_id, table_count > 0 AS context_ok, table_count, query_count,
    first(earlier ORDER BY conv_id, seq) FILTER (kind = 'user') AS history_len,
    count(*) FILTER (kind != 'user') AS replies,
    count(*) FILTER (tag = 'data/matched_query') > 0 AS verified,
    first(preview ORDER BY conv_id, seq) FILTER (tag = 'text/FINAL_RESPONSE') AS answer
FROM contexts LEFT JOIN messages USING (request_id)
GROUP BY request_id, table_count, query_count
