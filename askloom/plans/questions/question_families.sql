-- uses: requests
WITH RECURSIVE asked AS (
    SELECT agent, normalized(question) AS wording, count(*) AS asks
    FROM requests WHERE agent IS NOT NULL AND wording IS NOT NULL GROUP BY ALL
), worded AS (
    SELECT *, tokens(wording) AS words FROM asked
), links AS MATERIALIZED (
    SELECT agent, a.wording, b.wording AS other
    FROM worded a JOIN worded b USING (agent)
    WHERE 5 * len(list_intersect(a.words, b.words))
        >= 4 * greatest(len(list_distinct(a.words || b.words)), 1)
), reached (agent, wording, other) AS (
    SELECT agent, wording, wording FROM asked
    UNION
    SELECT r.agent, r.wording, l.other
    FROM reached r JOIN links l ON l.agent = r.agent AND l.wording = r.other
)
SELECT agent, wording AS question, asks, min(other) AS family, count(*) AS family_size
FROM asked JOIN reached USING (agent, wording)
GROUP BY agent, wording, asks
