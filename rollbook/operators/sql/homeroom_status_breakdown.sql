-- uses: homeroom_records
SELECT dense_rank() OVER (ORDER BY date NULLS LAST, status) AS row_no,
       dense_rank() OVER (ORDER BY grade_num NULLS LAST, grade, homeroom_advisor) AS column_no,
       date, status, grade, grade_num, homeroom_advisor,
       coalesce(grade || '/' || homeroom_advisor, 'Total') AS header, count(*) AS marks
FROM homeroom_records
WHERE student_id IS NOT NULL AND grade IS NOT NULL
  AND grade_num IS NOT NULL AND homeroom_advisor IS NOT NULL
GROUP BY CUBE ((date, status), (grade, grade_num, homeroom_advisor))
HAVING count(*) > 0
