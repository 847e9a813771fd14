SELECT DISTINCT class_id, teacher_id FROM class_teachers
WHERE deleted_at IS NULL AND teacher_id IN (SELECT id FROM teachers)
