-- uses: combined_sheets
SELECT * EXCLUDE (match_date) FROM combined_sheets WHERE match_date IS NOT false
