-- uses: entries
WITH masked AS (
    SELECT *, array_to_string([
        CASE WHEN piece[1:2] IN ('--', '/*') THEN ' ' WHEN piece[1] IN ('''', '"') THEN '"'
             ELSE piece END
        FOR piece IN regexp_extract_all(sql_query,
            '(?s)`[^`]*`|--[^\r\n]*|/\*.*?\*/|''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*"|.')], '') AS code
    FROM entries
)
SELECT agent, entry_no, CASE
    WHEN wording IS NULL THEN 'no_question'
    WHEN coalesce(stripped(code), '') = '' THEN 'no_sql'
    WHEN NOT regexp_matches(stripped(code), '(?i)^(select|with)\b')
      OR contains(regexp_replace(stripped(code), '`[^`]*`|;$', '', 'g'), ';') THEN 'not_a_query'
    WHEN len([1 FOR name IN regexp_extract_all(code, '`([^`]*)`', 1)
              IF regexp_full_match(name, '[^.]+\.[^.]+\.[^.]+') AND NOT coalesce(list_contains(
                  [t.project_id || '.' || t.dataset_id || '.' || t.table_id FOR t IN tables], name),
                  false)]) > 0 THEN 'foreign_table'
    WHEN entry_no > min(entry_no) OVER (PARTITION BY agent, wording) THEN 'shadowed'
    ELSE 'ok' END AS status
FROM masked
