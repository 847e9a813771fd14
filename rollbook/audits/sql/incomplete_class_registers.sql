WITH lessons AS (
  SELECT DISTINCT class_id, date, period
  FROM class_marks JOIN classes c ON c.id = class_id AND NOT c.archived
  WHERE period IS NOT NULL AND isodow(date) <= 5),
expected AS (
  SELECT DISTINCT class_id, user_id AS student_id
  FROM memberships WHERE deleted_at IS NULL AND user_id IN (SELECT id FROM students)),
taken AS (
  SELECT DISTINCT class_id, date, period, student_id, true AS is_marked
  FROM class_marks WHERE status IS NOT NULL)
SELECT class_id, date, period, count(*) AS enrolled, count(is_marked) AS marked,
       enrolled - marked AS unmarked
FROM lessons
JOIN expected USING (class_id)
LEFT JOIN taken USING (class_id, date, period, student_id)
GROUP BY class_id, date, period
HAVING unmarked > 0
