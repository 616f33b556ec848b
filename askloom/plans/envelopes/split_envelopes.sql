-- uses: envelopes
SELECT response_id, envelope_no, kind, task_id, state, context_id FROM envelopes
UNION ALL
SELECT response_id, -1, CASE WHEN envelope_list IS NULL THEN 'unreadable' ELSE 'empty' END,
    NULL, NULL, NULL
FROM responses WHERE coalesce(len(envelope_list), 0) = 0
