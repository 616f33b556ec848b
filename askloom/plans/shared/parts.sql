-- One row per part of an envelope.
-- uses: envelopes
SELECT *, part ->> '$.metadata.gda_message.subType' AS subtype, part ->> '$.text' AS text,
    part -> '$.data.data' AS data
FROM (SELECT *, unnest(part_list) AS part, generate_subscripts(part_list, 1) - 1 AS part_no
      FROM envelopes)
