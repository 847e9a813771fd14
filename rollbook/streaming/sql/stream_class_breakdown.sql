-- uses: class_records
SELECT date, status, grade, grade_num, count(*) AS marks
FROM class_records
WHERE student_id IS NOT NULL AND grade IS NOT NULL AND grade_num IS NOT NULL
GROUP BY date, status, grade, grade_num
