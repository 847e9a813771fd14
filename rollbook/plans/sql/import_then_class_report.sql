-- uses: refreshed_class_records
SELECT date, status, grade, grade_num, count(*) AS marks
FROM refreshed_class_records
WHERE date BETWEEN DATE '2024-02-26' AND DATE '2024-03-01'
  AND student_id IS NOT NULL AND grade IS NOT NULL AND grade_num IS NOT NULL
GROUP BY date, status, grade, grade_num
