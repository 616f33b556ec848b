-- uses: audited, outcomes
SELECT request_id, principal,
    CASE outcome WHEN 'denied' THEN 'denied_despite_grants' ELSE 'succeeded_without_grants' END
        AS finding,
    missing
FROM audited JOIN outcomes USING (request_id)
WHERE outcome = 'denied' AND missing = '' OR outcome = 'succeeded' AND missing != ''
