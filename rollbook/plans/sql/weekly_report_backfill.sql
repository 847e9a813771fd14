-- uses: all_records
SELECT source AS job, week_start, week_start + 4 AS week_end,
       count(DISTINCT student) AS report_rows, count(*) AS marks,
       count(*) FILTER (status = 'Absent') AS absent_marks,
       count(DISTINCT student) FILTER (status = 'Absent') AS absent_rows
FROM (SELECT *, (student_id, student_name, grade, grade_num) AS student FROM all_records)
WHERE student_id IS NOT NULL AND student_name IS NOT NULL
  AND grade IS NOT NULL AND grade_num IS NOT NULL
GROUP BY source, week_start
