-- uses: parts
SELECT response_id, envelope_list IS NOT NULL AS readable, coalesce(len(envelope_list), 0) AS envelopes,
    coalesce(bare_lines, 0) + coalesce(part_lines, 0) AS lines, context_id, final_state,
    coalesce(matches, 0) > 0 AS verified, matched_question
FROM responses
LEFT JOIN (
    SELECT response_id, count(*) FILTER (is_bare) AS bare_lines,
        first(state ORDER BY envelope_no) FILTER (is_final) AS final_state
    FROM envelopes GROUP BY response_id) USING (response_id)
LEFT JOIN (
    SELECT response_id, count(*) AS part_lines,
        count(*) FILTER (subtype = 'matched_query_question') AS matches,
        first(text ORDER BY envelope_no, part_no) FILTER (subtype = 'matched_query_question')
            AS matched_question
    FROM parts GROUP BY response_id) USING (response_id)
