-- uses: readers
SELECT service, caller, principal, table_name, count(*) AS requests,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM requests JOIN readers USING (table_name)
WHERE service IS NOT NULL AND caller IS NOT NULL AND principal IS NOT NULL
  AND list_has_any(may_read, [principal, '*']) AND NOT list_has_any(may_read, [caller, '*'])
GROUP BY service, caller, principal, table_name
