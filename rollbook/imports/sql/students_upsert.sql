WITH winners AS (
  SELECT * EXCLUDE (change_id, changed_at) FROM student_feed WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT *, 'kept' AS origin FROM students ANTI JOIN winners USING (id)
UNION ALL
SELECT *, CASE WHEN id IN (SELECT id FROM students) THEN 'updated' ELSE 'inserted' END FROM winners
