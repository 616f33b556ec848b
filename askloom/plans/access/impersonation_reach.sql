-- uses: permissions
WITH RECURSIVE steps AS (
    SELECT DISTINCT principal, resource AS account
    FROM permissions WHERE permission = 'tokenCreator' AND starts_with(resource, 'serviceAccount:')
), reached (principal, account, hops) USING KEY (principal, account) AS (
    SELECT principal, account, 1::BIGINT FROM steps
    UNION ALL
    SELECT DISTINCT r.principal, s.account, r.hops + 1
    FROM reached r JOIN steps s ON s.principal = r.account
    WHERE NOT EXISTS (SELECT 1 FROM recurring.reached k
                      WHERE k.principal = r.principal AND k.account = s.account)
)
SELECT *, account IN (SELECT principal FROM permissions WHERE permission = 'tables.getData')
    AS reads_data
FROM reached WHERE principal != account
