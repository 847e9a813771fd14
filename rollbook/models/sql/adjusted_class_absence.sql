WITH RECURSIVE counts AS (
  SELECT student_id, class_id, count(*) AS marks, count(*) FILTER (status = 'Absent') AS absences,
         sum(absences) OVER () / sum(marks) OVER () AS base
  FROM class_marks WHERE status IS NOT NULL GROUP BY student_id, class_id),
fitted(sweep, class_id, factor) AS (
  SELECT DISTINCT 0, class_id, CAST(1 AS DOUBLE) FROM counts
  UNION ALL
  SELECT sweep + 1, class_id, (sum(absences) + 1) / (1 + sum(base * marks * factor))
  FROM counts
  JOIN (SELECT sweep, student_id, (sum(absences) + 1) / (1 + sum(base * marks * factor)) AS factor
        FROM counts JOIN fitted USING (class_id)
        WHERE sweep < 10 GROUP BY sweep, student_id) USING (student_id)
  GROUP BY sweep, class_id)
SELECT class_id, CAST(sum(marks) AS BIGINT) AS marks, CAST(sum(absences) AS BIGINT) AS absent_marks,
       factor AS class_factor
FROM counts JOIN fitted USING (class_id)
WHERE sweep = 10
GROUP BY class_id, factor
