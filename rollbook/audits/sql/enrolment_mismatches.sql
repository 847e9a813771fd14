WITH entries AS (
  SELECT student_id AS student_key, class_id, date FROM class_marks WHERE status IS NOT NULL
  UNION ALL BY NAME
  SELECT user_id AS student_key, class_id, deleted_at IS NULL AS is_live, deleted_at FROM memberships),
pairs AS (
  SELECT student_key, class_id, count(date) AS marks, max(date) AS last_marked,
         CASE WHEN count(is_live) = 0 THEN 'never_enrolled'
              WHEN bool_or(is_live) THEN CASE WHEN count(date) = 0 THEN 'never_marked' END
              WHEN max(date) > CAST(max(deleted_at) AS DATE) THEN 'marked_after_drop' END AS problem
  FROM entries GROUP BY student_key, class_id)
SELECT student_key, class_id, s.student_id, c.name AS class_name, problem, marks, last_marked
FROM pairs
JOIN students s ON s.id = student_key
JOIN classes c ON c.id = class_id AND NOT c.archived
WHERE problem IS NOT NULL
