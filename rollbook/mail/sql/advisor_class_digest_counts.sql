-- What the advisors' messages about lessons in the week of 12 February 2024 must show.
SELECT t.id AS advisor_id, t.full_name AS homeroom_advisor, s.student_id,
       s.display_name AS student_name, s.class_grade AS grade,
       s.class_grade_number - 1 AS grade_num, m.status, count(*) AS marks
FROM class_marks m
JOIN students s ON s.id = m.student_id
JOIN teachers t ON t.id = s.homeroom_advisor_id
JOIN classes c ON c.id = m.class_id AND NOT c.archived
SEMI JOIN memberships e ON e.user_id = s.id AND e.class_id = c.id AND e.deleted_at IS NULL
WHERE m.date BETWEEN DATE '2024-02-12' AND DATE '2024-02-16' AND m.status IS NOT NULL
  AND s.student_id IS NOT NULL AND s.display_name IS NOT NULL
  AND s.class_grade IS NOT NULL AND s.class_grade_number IS NOT NULL
GROUP BY ALL
