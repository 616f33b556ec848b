-- uses: requests, entries
WITH asked AS (
    SELECT request_id, agent, tokens(question) AS words
    FROM requests WHERE agent IS NOT NULL AND inline_context IS NULL
), best AS (
    SELECT request_id, entry_no, entry_question,
        len(list_intersect(words, tokens(entry_question)))
            / greatest(len(list_distinct(words || tokens(entry_question))), 1) AS score
    FROM asked JOIN entries USING (agent)
    WHERE score >= 0.5
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY score DESC, entry_no) = 1
)
SELECT request_id, agent, entry_no, entry_question AS matched_question, score
FROM asked LEFT JOIN best USING (request_id)
