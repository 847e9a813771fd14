SELECT s.id AS student_key, s.student_id, s.display_name AS student_name, s.class_grade AS grade,
       s.class_grade_number - 1 AS grade_num, y.name AS year_group, y.program,
       t.id AS advisor_id, t.full_name AS homeroom_advisor
FROM students s
JOIN year_groups y ON y.id = s.year_group_id
JOIN teachers t ON t.id = s.homeroom_advisor_id
