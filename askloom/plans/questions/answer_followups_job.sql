-- uses: requests, native_cells, envelope_cells, measured_trees
WITH turns AS (
    SELECT request_id, transport, row_number() OVER (ORDER BY ts, request_id) AS n,
        coalesce(CASE transport
            WHEN 'native' THEN
                (SELECT min(m.conv_id) FROM messages m WHERE m.request_id = r.request_id)
            WHEN 'a2a' THEN (SELECT string_split(min(context_id), '/')[-1]
                             FROM responses e WHERE e.request_id = r.request_id) END,
            conv_id) AS conversation
    FROM requests r WHERE table_name = 'town-open-data.greenery.trees'
), cells AS (
    SELECT *, dense_rank() OVER (ORDER BY n, ingest_ts, conv_id, seq, part_no) AS result_no
    FROM (
        SELECT request_id, 'native' AS transport, NULL AS ingest_ts, conv_id, seq, 0 AS part_no,
            row_no, col_no, column_name, value
        FROM native_cells JOIN messages USING (conv_id, seq)
        UNION ALL
        SELECT request_id, 'a2a', ingest_ts, response_id, envelope_no, part_no,
            row_no, col_no, column_name, value
        FROM envelope_cells JOIN responses USING (response_id)
    ) JOIN turns USING (request_id, transport)
    WHERE value NOT IN ('', 'Unlisted ::', 'Vacant site ::', '::')
), with_species AS (
    SELECT t.*, value AS species, result_no, row_no
    FROM (FROM turns WHERE conversation IS NOT NULL
          QUALIFY n > min(n) OVER (PARTITION BY transport, conversation)) t
    LEFT JOIN cells c ON c.transport = t.transport AND c.conversation = t.conversation
        AND c.n < t.n AND column_name = 'species'
    QUALIFY row_number() OVER (PARTITION BY t.n ORDER BY result_no DESC, row_no, col_no) = 1
), referents AS (
    SELECT t.request_id, t.transport, t.conversation, species, value AS care_taker
    FROM with_species t
    LEFT JOIN cells c ON c.transport = t.transport AND c.conversation = t.conversation
        AND c.n < t.n AND column_name = 'care_taker' AND species IS NOT NULL
        AND (c.result_no, c.row_no) >= (t.result_no, t.row_no)
    QUALIFY row_number() OVER (PARTITION BY t.n ORDER BY c.result_no DESC, c.row_no, col_no) = 1
)
SELECT *,
    (SELECT t.care_taker FROM trees t WHERE t.species = r.species AND t.care_taker IS NOT NULL
     GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_care_taker,
    CASE WHEN species IS NOT NULL THEN (
        SELECT count(*) FROM trees t
        WHERE t.species = r.species AND (r.care_taker IS NULL OR t.care_taker = r.care_taker)
    ) END AS tree_count,
    (SELECT avg(dbh_value) FROM measured_trees t
     WHERE t.species = r.species AND (r.care_taker IS NULL OR t.care_taker = r.care_taker)) AS avg_dbh
FROM referents r
