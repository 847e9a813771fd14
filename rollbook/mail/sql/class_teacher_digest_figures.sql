-- uses: taught_class_records, teacher_recipients
-- All but the body of the class teachers' messages for the week of 12 February 2024.
WITH week AS (
  SELECT *, student_id IS NOT NULL AND student_name IS NOT NULL
            AND grade IS NOT NULL AND grade_num IS NOT NULL AS counts
  FROM taught_class_records WHERE date BETWEEN DATE '2024-02-12' AND DATE '2024-02-16')
SELECT teacher_id, full_name AS teacher_name, recipients,
       count(DISTINCT class_id) FILTER (counts) AS class_count,
       count(DISTINCT (student_id, student_name, grade, grade_num)) FILTER (counts) AS report_rows,
       count(*) FILTER (counts) AS marks,
       count(*) FILTER (counts AND status = 'Absent') AS absent_marks
FROM week JOIN teachers ON id = teacher_id LEFT JOIN teacher_recipients USING (teacher_id)
GROUP BY teacher_id, full_name, recipients
