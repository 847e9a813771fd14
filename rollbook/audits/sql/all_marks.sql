SELECT 'class' AS source, student_id AS student_key, class_id AS target_id, date, period, status, note
FROM class_marks
UNION ALL
SELECT 'homeroom', student_id, year_group_id, date, NULL, status, note FROM homeroom_marks
