-- uses: parts
WITH opened AS (
    SELECT *, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS blanks,
        regexp_replace(trim(text, blanks), '^Executing: ', '') AS rest,
        nullif(trim(CASE WHEN rest LIKE '```sql%```' THEN rest[7:-4]
                         WHEN rest LIKE '```%```' THEN rest[4:-4] ELSE rest END, blanks), '') AS bare,
        coalesce(subtype IN ('generated_sql', 'matched_query_sql'), false) AS is_statement,
        row_number() OVER (ORDER BY ingest_ts, response_id, envelope_no, part_no) AS n
    FROM parts
), sources AS (
    SELECT request_id, min(n) AS n, string_agg(coalesce(
        (data ->> 'projectId') || '.' || (data ->> 'datasetId') || '.' || (data ->> 'tableId'), '?'),
        ',' ORDER BY n) AS source_tables
    FROM opened WHERE subtype = 'query_datasource' GROUP BY request_id, response_id, envelope_no
), results AS (
    SELECT *, (
        SELECT CASE WHEN count(DISTINCT t.bare) = 1 THEN min(t.bare) END FROM opened t
        WHERE t.request_id = r.request_id AND t.n < r.n AND t.part_no = 1 AND NOT t.is_statement
          AND (t.part_list[1] ->> 'text') = 'Running a query') AS announced
    FROM opened r WHERE subtype = 'result_data'
)
SELECT r.response_id, r.envelope_no, r.part_no, r.request_id, named.text AS result_name,
    greatest(len([1 FOR l IN string_split(r.text, chr(10)) IF starts_with(l, '|')]) - 2, 0) AS row_count,
    source_tables, regexp_extract(s.subtype, '[a-z]+') AS sql_origin,
    coalesce(s.bare, CASE WHEN s.subtype = 'generated_sql' THEN announced END) AS sql_text,
    s.bare IS NULL AND sql_text IS NOT NULL AS sql_recovered, j.data ->> 'jobId' AS job_id
FROM results r
ASOF LEFT JOIN (FROM opened WHERE subtype = 'result_name') named
    ON named.request_id = r.request_id AND r.n > named.n
ASOF LEFT JOIN sources q ON q.request_id = r.request_id AND r.n > q.n
ASOF LEFT JOIN (FROM opened WHERE is_statement) s ON s.request_id = r.request_id AND r.n > s.n
ASOF LEFT JOIN (FROM opened WHERE subtype = 'big_query_job') j
    ON j.request_id = r.request_id AND r.n > j.n
