WITH marks AS (
  SELECT m.class_id, c.name AS class_name, m.status,
         c.archived IS NOT FALSE OR NOT EXISTS (
           SELECT 1 FROM memberships e
           WHERE e.user_id = m.student_id AND e.class_id = m.class_id AND e.deleted_at IS NULL
         ) AS is_hidden
  FROM class_marks m
  JOIN students s ON s.id = m.student_id
  JOIN classes c ON c.id = m.class_id
  WHERE m.status IS NOT NULL AND isodow(m.date) <= 5
    AND EXISTS (SELECT 1 FROM memberships e
                WHERE e.user_id = m.student_id AND e.class_id = m.class_id
                  AND (e.deleted_at IS NULL OR e.deleted_at >= m.date)))
SELECT class_id, class_name, count(*) AS marks, count(*) FILTER (status = 'Absent') AS absent_marks,
       count(*) FILTER (is_hidden) AS hidden_marks
FROM marks
GROUP BY class_id, class_name
