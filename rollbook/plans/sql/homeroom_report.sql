-- uses: homeroom_records, weekly_report_cells
SELECT report, row_label, header, cell FROM weekly_report_cells WHERE source = 'homeroom'
UNION ALL
SELECT 'status_breakdown', coalesce(CAST(date AS VARCHAR) || '/' || status, 'Total'),
       coalesce(grade || '/' || homeroom_advisor, 'Total'), CAST(count(*) AS VARCHAR)
FROM homeroom_records
WHERE date BETWEEN DATE '2024-02-12' AND DATE '2024-02-16' AND student_id IS NOT NULL
  AND grade IS NOT NULL AND grade_num IS NOT NULL AND homeroom_advisor IS NOT NULL
GROUP BY CUBE ((date, status), (grade, grade_num, homeroom_advisor))
HAVING count(*) > 0
