-- uses: homeroom_records
SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, student_id, student_name, grade,
       grade_num, count(*) FILTER (status = 'Absent') AS absent,
       count(*) FILTER (status = 'Late') AS late, count(*) FILTER (status = 'Present') AS present,
       count(*) - absent - late - present AS other_marks
FROM homeroom_records
WHERE student_id IS NOT NULL AND student_name IS NOT NULL
  AND grade IS NOT NULL AND grade_num IS NOT NULL
GROUP BY week_start, student_id, student_name, grade, grade_num
