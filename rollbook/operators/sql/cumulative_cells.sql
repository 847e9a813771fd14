-- uses: all_records
WITH complete AS (
  SELECT source, student_id, student_name, grade, grade_num, status FROM all_records
  WHERE student_id IS NOT NULL AND student_name IS NOT NULL
    AND grade IS NOT NULL AND grade_num IS NOT NULL),
report_rows AS (
  SELECT source, student_id, student_name, grade, grade_num,
         rank() OVER (PARTITION BY source
                      ORDER BY count(*) FILTER (status = 'Absent') DESC, grade_num DESC) AS sort_rank
  FROM complete GROUP BY source, student_id, student_name, grade, grade_num),
report_columns AS (
  SELECT source, status,
         CAST(row_number() OVER (PARTITION BY source ORDER BY min(place), status) AS INT) AS column_no
  FROM (SELECT source, status, 0 AS place FROM complete
        UNION ALL
        SELECT * FROM (VALUES ('homeroom'), ('class')),
                      (VALUES ('Absent', 0), ('Excused', 1), ('Suspended', 2)))
  GROUP BY source, status),
counts AS (SELECT *, count(*) AS marks FROM complete GROUP BY ALL)
SELECT source, student_id, student_name, grade, grade_num, status,
       coalesce(marks, 0) AS marks, column_no, sort_rank
FROM report_rows
JOIN report_columns USING (source)
LEFT JOIN counts USING (source, student_id, student_name, grade, grade_num, status)
