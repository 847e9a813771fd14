-- uses: cumulative_cells
SELECT * EXCLUDE (source) FROM cumulative_cells WHERE source = 'class'
