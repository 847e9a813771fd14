-- uses: ordinary_lessons
WITH RECURSIVE visits AS (
  SELECT DISTINCT student_id, class_id, date, period
  FROM class_marks JOIN ordinary_lessons USING (class_id, date, period)
  WHERE status IN ('Present', 'Late') AND date BETWEEN DATE '2024-02-05' AND DATE '2024-02-09'),
contacts AS (
  SELECT DISTINCT a.student_id AS here, b.student_id AS there
  FROM visits a JOIN visits b USING (class_id, date, period)),
reached(student_key, hops, nearest_source) USING KEY (student_key) AS (
  SELECT DISTINCT student_id, 0, student_id FROM homeroom_marks
  WHERE status = 'Sick' AND date BETWEEN DATE '2024-02-05' AND DATE '2024-02-09'
  UNION ALL
  SELECT there, min(hops) + 1, min(nearest_source)
  FROM reached JOIN contacts ON here = student_key
  WHERE there NOT IN (SELECT student_key FROM recurring.reached)
  GROUP BY there)
SELECT * FROM reached
