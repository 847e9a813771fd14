SELECT * FROM class_marks
SEMI JOIN (SELECT * FROM homeroom_marks WHERE status IN ('Present', 'Late')) USING (student_id, date)
