-- uses: messages
WITH queries AS (
    SELECT conv_id, turn_no, seq, coalesce(array_to_string([
        coalesce(t.project_id || '.' || t.dataset_id || '.' || t.table_id, '?')
        FOR t IN [d.bigquery_table_reference FOR d IN reply.data.query.datasources]], ','), '')
        AS source_tables
    FROM messages WHERE tag = 'data/query'
), statements AS (
    SELECT conv_id, turn_no, seq, split_part(sub_kind, '_', 1) AS sql_origin,
        coalesce(reply.data.generated_sql, example.sql_query) AS sql_text
    FROM messages WHERE tag IN ('data/generated_sql', 'data/matched_query')
), jobs AS (
    SELECT conv_id, turn_no, seq, job.job_id FROM messages WHERE tag = 'data/big_query_job'
)
SELECT r.conv_id, r.seq, r.turn_no, result.name AS result_name, result_rows AS row_count,
    source_tables, sql_origin, sql_text, job_id
FROM (SELECT * FROM messages WHERE tag = 'data/result') r
ASOF LEFT JOIN queries q ON q.conv_id = r.conv_id AND q.turn_no = r.turn_no AND r.seq > q.seq
ASOF LEFT JOIN statements s ON s.conv_id = r.conv_id AND s.turn_no = r.turn_no AND r.seq > s.seq
ASOF LEFT JOIN jobs j ON j.conv_id = r.conv_id AND j.turn_no = r.turn_no AND r.seq > j.seq
