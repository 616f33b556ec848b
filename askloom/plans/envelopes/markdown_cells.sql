-- uses: envelope_cells
SELECT * FROM envelope_cells
