-- uses: students_upsert, memberships_upsert, class_marks_upsert
SELECT s.student_id, s.class_grade AS grade, s.class_grade_number - 1 AS grade_num, m.date, m.status
FROM class_marks_upsert m
JOIN students_upsert s ON s.id = m.student_id
JOIN classes c ON c.id = m.class_id AND NOT c.archived
WHERE m.status IS NOT NULL AND isodow(m.date) <= 5
  AND EXISTS (SELECT 1 FROM memberships_upsert e
              WHERE e.user_id = m.student_id AND e.class_id = m.class_id AND e.deleted_at IS NULL)
