-- Each request once, with the identity that reached the data and the resource of its table.
SELECT *,
    CASE stated_mode
        WHEN 'end_user' THEN CASE WHEN has_user_token THEN caller END
        WHEN 'impersonate' THEN nullif(target_principal, '')
        ELSE runtime_principal END AS principal,
    CASE WHEN len(string_split(table_name, '.')) = 3 THEN
        'projects/' || split_part(table_name, '.', 1)
        || '/datasets/' || split_part(table_name, '.', 2)
        || '/tables/' || split_part(table_name, '.', 3) END AS table_resource
FROM (SELECT DISTINCT *, coalesce(lower(stripped(identity_mode)), 'adc') AS stated_mode
      FROM chat_requests)
