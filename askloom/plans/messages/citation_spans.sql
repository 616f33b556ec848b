-- uses: messages
WITH anchors AS (
    SELECT conv_id, seq, hex(encode(parts[1])) AS digits,
        unnest(reply.citation.anchors).text_message_anchor AS anchor,
        generate_subscripts(reply.citation.anchors, 1) - 1 AS anchor_no
    FROM messages WHERE kind != 'user' AND len(reply.citation.sources) > 0
)
SELECT conv_id, seq, anchor_no,
    coalesce(anchor.start_offset_bytes, 0) AS start_byte,
    coalesce(anchor.end_offset_bytes, 0) AS end_byte,
    CASE WHEN start_byte BETWEEN 0 AND end_byte AND end_byte <= length(digits) // 2
         THEN TRY(decode(unhex(substring(digits, 2 * start_byte + 1, 2 * (end_byte - start_byte)))))
    END AS cited_text
FROM anchors
