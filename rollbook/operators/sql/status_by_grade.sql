-- uses: all_records
WITH cells AS (
  SELECT source, status, grade, grade_num, count(*) AS marks FROM all_records
  WHERE student_id IS NOT NULL AND grade IS NOT NULL AND grade_num IS NOT NULL
  GROUP BY source, CUBE (status, (grade, grade_num))),
down AS (
  SELECT source, status, row_number() OVER (PARTITION BY source ORDER BY status NULLS LAST) AS row_no
  FROM cells GROUP BY source, status),
across AS (
  SELECT source, grade, grade_num,
         row_number() OVER (PARTITION BY source ORDER BY grade_num NULLS LAST, grade) AS column_no
  FROM cells GROUP BY source, grade, grade_num)
SELECT d.source, row_no, column_no, d.status, a.grade, a.grade_num,
       coalesce(a.grade, 'Total') AS header, coalesce(marks, 0) AS marks
FROM down d
JOIN across a ON a.source = d.source
LEFT JOIN cells c ON c.source = d.source AND c.status IS NOT DISTINCT FROM d.status
  AND c.grade IS NOT DISTINCT FROM a.grade AND c.grade_num IS NOT DISTINCT FROM a.grade_num
