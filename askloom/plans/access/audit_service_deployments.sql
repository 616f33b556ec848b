-- uses: requests, permissions
WITH deployments AS (
    SELECT service, runtime_principal,
        CASE WHEN stated_mode IN ('end_user', 'impersonate') THEN stated_mode ELSE 'adc' END AS mode,
        coalesce(list(target_principal) FILTER (stated_mode = 'impersonate' AND target_principal != ''),
                 []) AS targets,
        list(caller) AS callers
    FROM requests WHERE service IS NOT NULL AND runtime_principal IS NOT NULL GROUP BY 1, 2, 3
), holders AS (
    SELECT *,
        ARRAY(SELECT DISTINCT principal FROM permissions WHERE permission = 'actAs'
              AND starts_with(runtime_principal || '/', resource || '/')) AS deploying,
        ARRAY(SELECT DISTINCT principal FROM permissions WHERE permission = 'invoker'
              AND starts_with(service || '/', resource || '/')) AS invoking,
        ARRAY(SELECT resource || '/' FROM permissions WHERE permission = 'tokenCreator'
              AND principal IN (runtime_principal, '*')) AS mintable
    FROM deployments
)
SELECT service, runtime_principal, mode, len(deploying) AS deployers, len(invoking) AS invokers,
    concat_ws(',',
        CASE WHEN list_contains(invoking, '*') THEN 'open_to_all' END,
        CASE WHEN len(deploying) = 0 THEN 'no_deployer' END,
        CASE WHEN len([1 FOR t IN targets IF len([1 FOR m IN mintable IF starts_with(t || '/', m)]) = 0]) > 0
             THEN 'cannot_impersonate' END,
        CASE WHEN mode != 'adc' AND runtime_principal IN (
            SELECT principal FROM permissions WHERE permission IN ('jobs.create', 'tables.getData'))
             THEN 'runtime_has_data_roles' END,
        CASE WHEN EXISTS (
            FROM role_grants
            WHERE principal LIKE 'user:%' AND list_contains(callers, principal)
              AND NOT list_contains(deploying, principal)
              AND len([1 FOR a IN list_append(targets, runtime_principal)
                       IF starts_with(a || '/', resource || '/')]) > 0)
             THEN 'caller_holds_account' END) AS findings
FROM holders
