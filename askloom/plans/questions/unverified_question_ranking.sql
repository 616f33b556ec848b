-- uses: requests, messages
SELECT agent, row_number() OVER (PARTITION BY agent ORDER BY count(*) DESC, wording) AS place,
    wording AS question, count(*) AS asks, count(DISTINCT caller) AS callers
FROM (SELECT *, normalized(question) AS wording FROM requests)
SEMI JOIN (SELECT request_id FROM messages WHERE tag = 'data/generated_sql') USING (request_id)
ANTI JOIN (SELECT request_id FROM messages WHERE tag = 'data/matched_query') USING (request_id)
WHERE agent IS NOT NULL AND wording IS NOT NULL
GROUP BY agent, wording
QUALIFY place <= 10
