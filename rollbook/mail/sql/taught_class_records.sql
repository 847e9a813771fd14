-- uses: live_assignments
-- Each class record once for each of its teachers, or once with none.
SELECT a.teacher_id, m.class_id, s.student_id, s.display_name AS student_name, c.name AS class_name,
       s.class_grade AS grade, s.class_grade_number - 1 AS grade_num, c.program_code AS program,
       m.date, dayname(m.date) AS day, m.period, m.status, m.note
FROM class_marks m
JOIN students s ON s.id = m.student_id
JOIN classes c ON c.id = m.class_id AND NOT c.archived
LEFT JOIN live_assignments a ON a.class_id = m.class_id
WHERE m.status IS NOT NULL AND isodow(m.date) <= 5
  AND EXISTS (SELECT 1 FROM memberships e
              WHERE e.user_id = m.student_id AND e.class_id = m.class_id AND e.deleted_at IS NULL)
