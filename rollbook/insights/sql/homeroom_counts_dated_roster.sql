WITH entries AS (SELECT * FROM student_feed UNION ALL BY NAME SELECT * FROM students),
in_force AS (
  SELECT d.student_id, d.date, e.year_group_id, e.homeroom_advisor_id AS advisor_id
  FROM (SELECT DISTINCT student_id, date FROM homeroom_marks) d
  JOIN entries e ON e.id = d.student_id AND coalesce(CAST(e.changed_at AS DATE) <= d.date, true)
  QUALIFY row_number() OVER (PARTITION BY d.student_id, d.date
                             ORDER BY e.changed_at DESC NULLS LAST, e.change_id DESC) = 1)
SELECT year_group_id, advisor_id, status, count(*) AS marks
FROM homeroom_marks JOIN in_force USING (student_id, date, year_group_id)
WHERE status IS NOT NULL AND isodow(date) <= 5
GROUP BY year_group_id, advisor_id, status
