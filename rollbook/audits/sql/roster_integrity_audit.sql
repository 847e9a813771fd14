SELECT * FROM (
  SELECT s.id AS student_key, s.student_id, unnest([
    CASE WHEN s.student_id IS NULL THEN 'no_number' END,
    CASE WHEN EXISTS (SELECT 1 FROM students o WHERE o.student_id = s.student_id AND o.id <> s.id)
         THEN 'shared_number' END,
    CASE WHEN display_name IS NULL THEN 'no_name' END,
    CASE WHEN class_grade IS NULL OR class_grade_number IS NULL THEN 'no_grade' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM year_groups y WHERE y.id = s.year_group_id)
         THEN 'no_year_group' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM teachers t WHERE t.id = s.homeroom_advisor_id)
         THEN 'no_advisor' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM memberships e JOIN classes c ON c.id = e.class_id
                          WHERE e.user_id = s.id AND e.deleted_at IS NULL AND NOT c.archived)
         THEN 'no_class' END]) AS problem
  FROM students s)
WHERE problem IS NOT NULL
