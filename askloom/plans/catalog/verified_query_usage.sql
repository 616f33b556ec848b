-- uses: entries, requests, messages
SELECT e.agent, entry_no, count(DISTINCT request_id) AS hits,
    count(DISTINCT request_id) FILTER (h.sql_query IS DISTINCT FROM e.sql_query) AS stale_hits,
    max(ts) AS last_hit
FROM entries e LEFT JOIN (
    SELECT request_id, agent, r.ts, example.natural_language_question AS question, example.sql_query
    FROM requests r JOIN messages USING (request_id)
    WHERE inline_context IS NULL AND tag = 'data/matched_query'
) h ON h.agent = e.agent AND h.question = e.entry_question
GROUP BY e.agent, entry_no
