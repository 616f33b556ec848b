-- uses: messages
WITH anchors AS (
    SELECT conv_id, seq, reply.citation.sources,
        unnest(reply.citation.anchors).text_message_anchor.source_ids AS ids,
        generate_subscripts(reply.citation.anchors, 1) - 1 AS anchor_no
    FROM messages WHERE kind != 'user' AND len(reply.citation.sources) > 0
), named AS (
    SELECT *, unnest(ids) AS source_id, generate_subscripts(ids, 1) - 1 AS ref_no FROM anchors
)
SELECT conv_id, seq, anchor_no, ref_no, source_id, source IS NOT NULL AS found,
    CASE WHEN source.uri IS NOT NULL THEN 'uri'
         WHEN source.example_query IS NOT NULL THEN 'example_query'
         WHEN source.glossary_term IS NOT NULL THEN 'glossary_term' END AS source_type,
    source.title
FROM (SELECT *, [s FOR s IN sources IF s.id = source_id][1] AS source FROM named)
