-- uses: parts
WITH tables AS (
    SELECT response_id, envelope_no, part_no, [
        [replace(replace(trim(cell, ' '), '\_', '_'), chr(1), '|')
         FOR cell IN string_split(replace(line, '\|', chr(1)), '|')[2:-2]]
        FOR line IN string_split(text, chr(10)) IF starts_with(line, '|')] AS grid
    FROM parts WHERE subtype = 'result_data'
), data_rows AS (
    SELECT *, grid[1] AS header, unnest(grid[3:]) AS cells,
        generate_subscripts(grid[3:], 1) - 1 AS row_no
    FROM tables
)
SELECT response_id, envelope_no, part_no, row_no, col_no, column_name, cells[col_no + 1] AS value
FROM (SELECT * EXCLUDE (grid), unnest(header) AS column_name,
          generate_subscripts(header, 1) - 1 AS col_no
      FROM data_rows)
