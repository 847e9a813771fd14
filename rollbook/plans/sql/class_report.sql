-- uses: all_records, weekly_report_cells
WITH week AS (SELECT * FROM all_records WHERE source = 'class' AND week_start = DATE '2024-02-12'),
cells AS (
  SELECT coalesce(CAST(date AS VARCHAR) || '/' || status, 'Total') AS row_label,
         grade, grade_num, count(*) AS marks
  FROM week WHERE student_id IS NOT NULL AND grade IS NOT NULL AND grade_num IS NOT NULL
  GROUP BY CUBE ((date, status), (grade, grade_num)) HAVING count(*) > 0)
SELECT report, row_label, header, cell FROM weekly_report_cells WHERE source = 'class'
UNION ALL
SELECT 'status_breakdown', d.row_label, coalesce(a.grade, 'Total'), CAST(coalesce(marks, 0) AS VARCHAR)
FROM (SELECT DISTINCT row_label FROM cells) d
JOIN (SELECT DISTINCT grade, grade_num FROM cells) a ON true
LEFT JOIN cells c ON c.row_label = d.row_label
  AND c.grade IS NOT DISTINCT FROM a.grade AND c.grade_num IS NOT DISTINCT FROM a.grade_num
UNION ALL
SELECT 'raw_data', concat(student_id, '/', class_name, '/', day, '/', period), 'Summary', summary
FROM week
