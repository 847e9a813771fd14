-- uses: students_upsert, homeroom_marks_upsert
SELECT s.student_id, s.display_name AS student_name, s.class_grade AS grade,
       s.class_grade_number - 1 AS grade_num, t.full_name AS homeroom_advisor,
       m.date, m.status, m.note
FROM homeroom_marks_upsert m
JOIN students_upsert s ON s.id = m.student_id AND s.year_group_id = m.year_group_id
JOIN year_groups y ON y.id = s.year_group_id
JOIN teachers t ON t.id = s.homeroom_advisor_id
WHERE m.status IS NOT NULL AND isodow(m.date) <= 5
