-- uses: native_cells
SELECT * FROM native_cells
