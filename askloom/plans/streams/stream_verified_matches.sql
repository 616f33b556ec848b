-- uses: requests, entries
SELECT request_id, r.agent, entry_no IS NOT NULL AS matched, entry_no, sql_query
FROM requests r LEFT JOIN entries e ON e.agent = r.agent AND e.wording = normalized(r.question)
WHERE r.agent IS NOT NULL AND inline_context IS NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY entry_no) = 1
