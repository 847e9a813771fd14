-- uses: class_records
WITH cells AS (
  SELECT date, status, grade, grade_num, count(*) AS marks FROM class_records
  WHERE student_id IS NOT NULL AND grade IS NOT NULL AND grade_num IS NOT NULL
  GROUP BY CUBE ((date, status), (grade, grade_num)) HAVING count(*) > 0),
down AS (
  SELECT date, status, row_number() OVER (ORDER BY date NULLS LAST, status) AS row_no
  FROM cells GROUP BY date, status),
across AS (
  SELECT grade, grade_num, row_number() OVER (ORDER BY grade_num NULLS LAST, grade) AS column_no
  FROM cells GROUP BY grade, grade_num)
SELECT row_no, column_no, d.date, d.status, a.grade, a.grade_num,
       coalesce(a.grade, 'Total') AS header, coalesce(marks, 0) AS marks
FROM (down d JOIN across a ON true)
LEFT JOIN cells c ON c.date IS NOT DISTINCT FROM d.date AND c.status IS NOT DISTINCT FROM d.status
  AND c.grade IS NOT DISTINCT FROM a.grade AND c.grade_num IS NOT DISTINCT FROM a.grade_num
