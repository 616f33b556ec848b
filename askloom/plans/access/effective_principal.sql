-- uses: requests
SELECT request_id,
    CASE WHEN stated_mode IN ('end_user', 'impersonate') THEN stated_mode ELSE 'adc' END AS mode,
    principal,
    CASE WHEN stated_mode = 'end_user' AND has_user_token IS NOT TRUE THEN 'no_token'
         WHEN stated_mode = 'impersonate' AND principal IS NULL THEN 'no_target' END AS problem,
    coalesce(principal = caller, false) AS acts_as_caller
FROM requests
